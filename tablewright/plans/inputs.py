"""Shared constants and configuration for the input tables."""

from __future__ import annotations

from datetime import datetime

from tablewright.operators.cleaner import TableCleaner

SEED = 42
TEST_FRACTION = 0.3
N_FEATURES = 6
EMBEDDING_DIM = 64
SCORE_CLASSES = ["a", "b", "c", "d"]
LISTINGS_AS_OF = datetime(2019, 1, 1)


def build_listing_cleaner(**overrides: object) -> TableCleaner:
    """Build a ``TableCleaner`` for a listings export. Keyword arguments override the default settings."""
    defaults = {
        "id_col": "row_id",
        "target": "sold",
        "categorical": ["grade"],
        "as_of": LISTINGS_AS_OF,
        "one_hot": ["deal", "heating", "city"],
        "max_categories": 5,
        "numeric_text": ["rooms"],
        "embedded_numbers": ["size_text"],
    }
    return TableCleaner(**defaults | overrides)
