"""Tokenization and predicates for free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column


def tokenize(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract lowercase tokens of Unicode letters, digits and underscores, preserving accents."""
    pattern = rf"[\p{{L}}\p{{N}}_]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return as_column(text).rlike(r"(?U)\A\s*\z")


def replace_newlines(text: ColumnOrName) -> Column:
    """Replace each line feed with a space. Carriage returns are preserved."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def matches_keywords(terms: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether an array of terms contains any of the keywords. Never returns null."""
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    return F.coalesce(F.arrays_overlap(terms, keyword_array), F.lit(False))
