"""Tests for the wayline library."""
