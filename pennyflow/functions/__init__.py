"""Column expressions: payload decoding, strict JSON checks, text tidying, UTC calendar buckets."""
