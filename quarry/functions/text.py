"""Text cleaning and tokenizing as native column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode digits and underscore.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# Every ASCII punctuation character (POSIX punct class).
ASCII_PUNCT_PATTERN = r"\p{Punct}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """The empty string becomes NULL; other text (white space included) is kept."""
    return F.nullif(_col(c), F.lit(""))


def lower_email(c) -> Column:
    """Empty email to NULL, else lower case by Unicode rules; no trimming."""
    return F.lower(empty_to_null(c))


def phone_digits(c) -> Column:
    """NULL or empty phone gives NULL; otherwise only ASCII digits are kept (``n/a`` gives '')."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), F.regexp_replace(c, r"[^0-9]", ""))


def tokenize(c) -> Column:
    """Lower-cased word tokens in text order, repeats kept; the empty array for no tokens."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_TOKEN_PATTERN), 0), F.lower)


def normalize_text(c) -> Column:
    """Lower case, delete all but ASCII letters, digits and white space, collapse white-space runs.

    There is no trimming: a leading or trailing run stays as one space.
    """
    kept = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9\s]", "")
    return F.regexp_replace(kept, r"\s+", " ")


def split_words(c) -> Column:
    """Normalized text split on spaces, with empty pieces dropped; NULL text gives no words."""
    words = F.filter(F.split(normalize_text(c), " "), lambda w: w != "")
    return F.coalesce(words, F.array().cast("array<string>"))


def count_non_ascii(c) -> Column:
    """Number of code points above 127; an emoji outside the BMP counts once."""
    return F.regexp_count(_col(c), F.lit(r"[^\x00-\x7F]"))


def first_year(c) -> Column:
    """First run of four ASCII digits read as an integer (``202403`` gives 2024); else NULL."""
    found = F.regexp_extract(_col(c), r"(\d{4})", 1)
    return F.when(found != "", found.cast("int"))


def amount_or_zero(c) -> Column:
    """Delete ASCII punctuation; all digits left gives that number, anything else 0."""
    stripped = F.regexp_replace(_col(c), ASCII_PUNCT_PATTERN, "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("long")).otherwise(F.lit(0).cast("long"))


def clean_numeric_text(c, strip: tuple[str, ...] = ("$", ",", "+", "km")) -> Column:
    """Numbers from text such as ``$5,000``, ``150,000km`` or ``1,000+``; other text gives NULL."""
    out = _col(c)
    for token in strip:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out.try_cast("double")


def split_tag_text(c) -> Column:
    """``<a><b>`` to ``[a, b]`` in written order, repeats kept; NULL gives the empty array."""
    c = _col(c)
    inner = F.regexp_extract_all(c, F.lit(r"<([^>]*)>"), 1)
    return F.coalesce(inner, F.array().cast("array<string>"))


def split_comma_list(c) -> Column:
    """A comma list to an array; items are not trimmed."""
    return F.split(_col(c), ",")
