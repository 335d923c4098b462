"""Tests for the skyledger library."""
