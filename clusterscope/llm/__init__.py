"""Operators for preparing language-model training text, each a distributed Spark job."""
