"""Column expressions for tokens, digests, fake values and text handling, using only Spark built-ins."""
