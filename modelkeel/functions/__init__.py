"""Column expressions: each takes columns or column names and returns a Column."""
