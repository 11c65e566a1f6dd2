"""Readers and writers for ratings, counts, vectors and models."""
