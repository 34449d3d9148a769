"""Column expressions: time, writing style and text cleaning."""
