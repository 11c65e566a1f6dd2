"""Transformations on ratings and vectors. Each takes and returns DataFrames."""
