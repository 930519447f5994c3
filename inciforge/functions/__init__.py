"""Column expressions: everything here builds native Spark ``Column`` objects (no UDFs)."""
