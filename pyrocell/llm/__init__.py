"""Operators that prepare text for training language models: extraction, filtering,
deduplication, mixing, sharding and tokenising, each a Spark job over a whole table."""
