"""Column expressions that type and normalise raw survey text."""
