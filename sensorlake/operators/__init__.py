"""Relational building blocks of the zone jobs, all on built-in Spark operators."""
