"""Execution strategies shared by the operators: skew-safe joins, work units, lineage truncation."""
