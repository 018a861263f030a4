"""Column expressions: the record-line grammar, tuple text, UTC time buckets."""
