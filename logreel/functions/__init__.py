"""Column expressions: JSON decoding and encoding, time conversion, SQL functions."""
