"""Operators that prepare training data for language models: token counts, deduplication,
quality and language models, mixing, sharding, packing and text extraction."""
