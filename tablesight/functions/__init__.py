"""Column expressions (no DataFrames): cleaning, typing, semantic predicates, vectors."""
