"""Spark jobs for flight delays, airport networks, ride pickups and wildfire detections."""

__version__ = "0.1.0"
