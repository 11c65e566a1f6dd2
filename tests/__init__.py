"""Tests for the tastegrid library."""
