"""Column expressions shared by the operators: text cleaning, lenient numbers and seeded hashing."""

from segmint.functions.hashing import seeded_fraction, seeded_hash
from segmint.functions.numeric import nan_to_null, to_double
from segmint.functions.text import category_label, indicator_suffix, trimmed

__all__ = [
    "category_label",
    "indicator_suffix",
    "nan_to_null",
    "seeded_fraction",
    "seeded_hash",
    "to_double",
    "trimmed",
]
