"""Table-level transformations. Each takes DataFrames and returns one, with no knowledge of paths."""
