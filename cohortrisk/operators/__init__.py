"""Source-agnostic analyses that take and return DataFrames."""
