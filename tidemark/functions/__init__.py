"""Column expressions: time bins and windows, money arithmetic, message keys."""
