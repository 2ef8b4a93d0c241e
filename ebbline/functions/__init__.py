"""Row-level rules. Each takes columns and returns a column of built-in expressions."""
