"""Column expressions: charset decoding, field parsing and surrogate keys."""
