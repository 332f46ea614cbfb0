"""Column expressions for money, timezone-naive timestamps, measures, text and deterministic random values."""
