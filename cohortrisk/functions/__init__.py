"""Column expressions for derived measures, clinical bands, checks, advice rules and text fields."""
