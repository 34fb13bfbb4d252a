"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenization and search.

Each module defines a DataFrame operator, followed by the job that applies it to a data directory.
"""
