"""Skew-tolerant relational operators that have no built-in Spark equivalent."""
