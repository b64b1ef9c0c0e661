"""Content hashes and text features for comments. All expressions return null for null text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword matched by the online toxic_word_count feature.
TOXIC_WORD = "stupid"

GOLD_FEATURES = ("comment_length", "word_count", "uppercase_ratio", "exclamation_count")


def comment_id(text: Column | str) -> Column:
    """Return the SHA-256 hash of the text as 64 hex digits."""
    return F.sha2(text, 256)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to compare texts without shuffling them."""
    return F.unhex(comment_id(text))


def comment_length(text: Column | str) -> Column:
    """Return the text length in code points."""
    return F.length(text)


def word_count(text: Column | str) -> Column:
    """Count words as spaces plus one; empty text counts as 1 and line breaks are not delimiters."""
    return _occurrences(text, " ") + 1


def exclamation_count(text: Column | str) -> Column:
    """Count exclamation marks."""
    return _occurrences(text, "!")


def count_uppercase_ascii(text: Column | str) -> Column:
    """Count ASCII uppercase letters (A-Z)."""
    return F.regexp_count(text, F.lit("[A-Z]"))


def count_uppercase_unicode(text: Column | str) -> Column:
    """Count Unicode uppercase characters."""
    return F.regexp_count(text, F.lit(r"\p{IsUppercase}"))


def uppercase_ratio_ascii(text: Column | str) -> Column:
    """Return the ASCII uppercase ratio used by the gold table, or 0 for empty text."""
    return count_uppercase_ascii(text) / F.greatest(comment_length(text), F.lit(1))


def uppercase_ratio_unicode(text: Column | str) -> Column:
    """Return the Unicode uppercase ratio used by the online store, or 0 for empty text."""
    return count_uppercase_unicode(text) / F.greatest(comment_length(text), F.lit(1))


def toxic_word_count(text: Column | str, word: str = TOXIC_WORD) -> Column:
    """Return 1 if the text contains ``word`` as a case-insensitive substring, otherwise 0."""
    return F.lower(text).contains(word.lower()).cast("int")


def gold_feature_columns(text: Column | str) -> list[Column]:
    """Return the gold table's feature columns, named as in ``GOLD_FEATURES``."""
    return [
        comment_length(text).alias("comment_length"),
        word_count(text).alias("word_count"),
        uppercase_ratio_ascii(text).alias("uppercase_ratio"),
        exclamation_count(text).alias("exclamation_count"),
    ]


def online_feature_columns(text: str) -> list[Column]:
    """Return the text and feature columns for the online store."""
    return [
        F.col(text).alias("comment_text"),
        comment_length(text).alias("comment_length"),
        uppercase_ratio_unicode(text).alias("uppercase_ratio"),
        exclamation_count(text).alias("exclamation_count"),
        toxic_word_count(text).alias("toxic_word_count"),
    ]


def _occurrences(text: Column | str, ascii_char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ascii_char)))
