"""Column expressions for UTC timestamps, exact rounding, symbol normalization and strict JSON parsing."""
