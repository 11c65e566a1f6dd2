"""Tests for the document operators."""
