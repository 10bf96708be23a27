"""Display names, search strings and n-gram index keys for ``subject_names`` rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.functions.text import char_ngrams, clean, split_on_wildcards
from watchmill.schema import PERSON


def first_and_surname() -> Column:
    """Concatenate first name and surname with a space, treating nulls as empty strings."""
    return F.concat_ws(
        " ", F.coalesce("first_name", F.lit("")), F.coalesce("surname", F.lit(""))
    )


def full_name() -> Column:
    """Return the cleaned entity name, or a person's first name and surname with ``single_string_name`` as fallback."""
    person_name = F.coalesce(
        clean(first_and_surname()), clean(F.col("single_string_name"))
    )
    return F.when(F.col("subject_type") == PERSON, person_name).otherwise(
        clean(F.col("entity_name"))
    )


def searchable_texts() -> Column:
    """Return the distinct lowercase strings to search: an entity's name, or both forms of a person's name."""
    person_names = F.array(first_and_surname(), "single_string_name")
    entity_names = F.array("entity_name")
    texts = F.when(F.col("subject_type") == PERSON, person_names).otherwise(
        entity_names
    )
    return F.array_distinct(F.transform(F.array_compact(texts), F.lower))


def text_ngram_hashes(text: Column) -> Column:
    """Return the n-gram hashes that index a text for the row's ``subject_type``. The empty n-gram indexes all texts."""
    return _hash_ngrams(F.array_append(_selective_ngrams(text), ""))


def term_ngram_hashes(term: Column) -> Column:
    """Return hashes found in the ``text_ngram_hashes`` of every text containing the term, which may have wildcards."""
    ngrams = F.flatten(F.transform(split_on_wildcards(term), _selective_ngrams))
    return _hash_ngrams(F.when(F.size(ngrams) > 0, ngrams).otherwise(F.lit([""])))


def empty_ngram_hash() -> Column:
    """Return the hash of the empty n-gram, which indexes every text of the row's ``subject_type``."""
    return _hash_ngrams(F.lit([""]))[0]


def _selective_ngrams(text: Column) -> Column:
    """Return all trigrams plus each non-ASCII character, since one or two of those are already selective."""
    return F.concat(
        char_ngrams(text, 3), F.regexp_extract_all(text, F.lit(r"[^\x00-\x7F]"), 0)
    )


def _hash_ngrams(ngrams: Column) -> Column:
    return F.array_distinct(
        F.transform(ngrams, lambda ngram: F.xxhash64("subject_type", ngram))
    )
