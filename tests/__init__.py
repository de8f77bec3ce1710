"""Tests for the freshet library."""
