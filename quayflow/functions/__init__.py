"""Column expressions whose semantics differ from the closest Spark built-in."""
