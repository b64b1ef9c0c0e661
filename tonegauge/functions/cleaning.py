"""Text normalization and tokenization shared by training and serving."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 2

# Java's \d, \s and \w match only ASCII, so use explicit Unicode classes.
# \p{Punct} matches the 32 ASCII punctuation characters, including underscore.
_PUNCTUATION = r"\p{Punct}"
_DIGIT = r"\p{Nd}"
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_LETTER = r"\p{L}\p{N}"
_TOKEN = f"[{_LETTER}]{{{MIN_TERM_LENGTH},}}"
_ASCII_DELETED = (string.punctuation + string.digits).encode()
_ASCII_CONTROLS_TO_SPACES = bytes.maketrans(bytes([*range(32), 127]), b" " * 33)


def cast_text(value: Column | str) -> Column:
    """Cast a column to string, preserving nulls."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def lowercase(text: Column | str) -> Column:
    """Convert to lowercase using the default Unicode case mapping."""
    return F.lower(text)


def strip_punctuation(text: Column | str) -> Column:
    """Remove ASCII punctuation, so that ``e-mail`` becomes ``email``."""
    return F.regexp_replace(text, f"{_PUNCTUATION}+", "")


def strip_digits(text: Column | str) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(text, f"{_DIGIT}+", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{_WHITESPACE}]+", " "))


def clean_text(text: Column | str) -> Column:
    """Normalize text: lowercase, remove digits and ASCII punctuation, and collapse whitespace."""
    return collapse_whitespace(
        strip_digits(strip_punctuation(lowercase(cast_text(text))))
    )


def tokenize(cleaned: Column | str) -> Column:
    """Extract alphanumeric tokens of length 2 or more, without stop word removal or stemming."""
    return F.regexp_extract_all(cleaned, F.lit(_TOKEN), 0)


def terms(text: Column | str) -> Column:
    """Compute ``tokenize(clean_text(text))`` in fewer passes over the text."""
    return tokenize(F.regexp_replace(lowercase(text), f"[{_PUNCTUATION}{_DIGIT}]+", ""))


def clean_non_ascii(lowercased: Column) -> Column:
    """Remove digits and replace non-ASCII, non-alphanumeric characters with spaces.

    ASCII-only text is returned unchanged.
    """
    cleaned = F.regexp_replace(
        strip_digits(lowercased), rf"[^\x00-\x7f{_LETTER}]+", " "
    )
    return F.when(F.octet_length(lowercased) > F.length(lowercased), cleaned).otherwise(
        lowercased
    )


def clean_ascii(text: bytes) -> bytes:
    """Remove ASCII punctuation and digits, and replace control characters with spaces.

    When applied after ``clean_non_ascii``, the words of at least ``MIN_TERM_LENGTH`` characters
    match the output of ``terms``.
    """
    return text.translate(_ASCII_CONTROLS_TO_SPACES, _ASCII_DELETED)
