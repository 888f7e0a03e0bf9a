"""Column expressions for dump parsing and row validation."""
