"""Readers for typed tables, raw text files and pickup messages."""
