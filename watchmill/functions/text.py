"""Column functions for cleaning and comparing text, and for parsing numbers and booleans.

Whitespace means space, tab, carriage return and line feed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return text.rlike(f"[^{WHITESPACE}]")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace. Blank text becomes null."""
    return F.when(has_text(text), F.btrim(text, F.lit(WHITESPACE)))


def clean(text: Column) -> Column:
    """Trim like ``strip`` and collapse each internal run of whitespace to a single space."""
    return F.when(
        has_text(text), F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))
    )


def normalize_name(text: Column) -> Column:
    """Clean and lowercase a name for comparison, preserving accents."""
    return F.lower(clean(text))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def sorted_words(text: Column) -> Column:
    """Sort the tokens from ``words`` and join them with spaces."""
    return F.array_join(F.sort_array(words(text)), " ")


def bag_of_words_key(text: Column) -> Column:
    """A key that texts share if they have the same words in any order. Null without words."""
    return F.nullif(sorted_words(text), F.lit(""))


def char_ngrams(text: Column, n: int) -> Column:
    """Return all n-grams of ``n`` code points in order, or an empty array if the text is too short."""
    # Capture in a lookahead so that n-grams overlap: each match consumes only one code point.
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def contains_term(text: Column, term: str) -> Column:
    """Return whether the text contains ``term``, ignoring case. ``%`` and ``_`` are SQL LIKE wildcards."""
    pattern = term.replace("\\", "\\\\")
    return F.ilike(text, F.lit(f"%{pattern}%"))


def matches_term(text: Column, term: Column) -> Column:
    """Case-sensitive variant of ``contains_term`` that takes the term from a column."""
    pattern = F.concat(
        F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    return F.when(
        term.contains("%") | term.contains("_"), F.like(text, pattern)
    ).otherwise(text.contains(term))


def split_on_wildcards(term: Column) -> Column:
    """Split a term on its wildcards. Returns at least one literal segment, which may be empty."""
    return F.split(term, "[%_]")


def _extract_leading_number(text: Column) -> Column:
    return F.regexp_extract(text, f"^[{WHITESPACE}]*([+-]?0*[1-9][0-9]*)", 1)


def parse_leading_int(text: Column) -> Column:
    """Parse the leading signed integer ("12abc" is 12). Returns null if it is missing, zero or out of range."""
    return _extract_leading_number(text).try_cast("int")


def parse_leading_long(text: Column) -> Column:
    """64-bit variant of ``parse_leading_int``."""
    return _extract_leading_number(text).try_cast("bigint")


def parse_strict_int(text: Column) -> Column:
    """Parse an integer in canonical decimal form. Anything else, such as "07" or "+7", becomes null."""
    return F.when(text.rlike(r"^(0|-?[1-9][0-9]*)\z"), text.try_cast("int"))


def flag(text: Column) -> Column:
    """Return whether the trimmed text equals "true". Never returns null."""
    return F.btrim(text, F.lit(WHITESPACE)).eqNullSafe("true")
