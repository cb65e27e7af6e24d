"""Column expressions: field splitting, value checks and derived values."""
