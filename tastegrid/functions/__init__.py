"""Column expressions for vector arithmetic, seeded randomness, blocking and strict parsing."""
