"""Operators that prepare training text for language models, as Spark jobs."""
