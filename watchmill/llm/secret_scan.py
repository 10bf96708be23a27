"""Secret detection with fixed regex patterns and sliding-window Shannon entropy, using only column expressions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of, eval_once
from watchmill.llm.spans import find_all, redact
from watchmill.llm.texts import null_to_empty
from watchmill.operators.frames import with_columns_computed_once


class CharacterClass(NamedTuple):
    """An ASCII character class. A run is high-entropy if any ``window`` of it reaches ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float


# About 99% of random windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.0),
    CharacterClass("0-9A-Z", 20, 3.45),
    CharacterClass("0-9a-z", 24, 3.65),
    CharacterClass("0-9A-Za-z+/_-", 20, 3.65),
)

_WORD_PART = r"[/_-]|[A-Za-z][a-z]{2,}+|[A-Z]{3,}+|[A-Za-z]?[0-9]++(?![A-Za-z])|[A-Za-z]{1,2}(?![A-Za-z0-9])"
# Parts of an identifier like toURLIfValid: short words, words with a vowel, and acronyms before a word or at the end.
_SHORT_WORD = r"(?:A[nst]|B[ey]|D[bo]|Go|I[dfnst]|My|No|O[fnpr]|To|Up)(?![a-z])"
_NAME_PART = (
    rf"[/_+-]|{_SHORT_WORD}|(?=[A-Z]?[a-z]*[aeiouy]|[AEIOU])[A-Za-z][a-z]{{2,}}+|(?<![A-Za-z])[a-z]{{1,5}}+(?![a-z])|"
    rf"[A-Z]{{1,5}}(?={_SHORT_WORD}|[A-Z][a-z]{{3}}|[/_+=-]|$)"
)
# A run of 20+ same-case letters is not a word if it has five consecutive consonants. "h" and "s" are not
# counted, because they often cluster in compound words.
_PRONOUNCEABLE = "".join(
    rf"(?!.*(?<![{letters}])(?=[{letters}]{{20}})[{letters}]*?(?i:[b-df-gj-np-rtv-xz][hs]*+){{5}})"
    for letters in ("a-z", "A-Z")
)

# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[^A-Za-z]*$",
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|x{6}",
    r"(?i)abcdefgh|01234567|12345678",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    # An "=" after plain words is an assignment, but after digits it is more likely a key's base64 padding.
    rf"^(?![^0-9]*+[0-9].*=){_PRONOUNCEABLE}(?:{_WORD_PART})++=*$",
    rf"^{_PRONOUNCEABLE}(?:{_NAME_PART})++=*$",
)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ENTROPY_KIND = "entropy"

_CANDIDATE_CHARACTERS = "0-9A-Za-z+/_-"
_PLAIN_PATH_SEGMENT = (
    r"(?<![^/])(?![^/]{20})(?:[A-Za-z][a-z]++|[A-Z]{2,}+|[0-9_-]++)++(?:/|$)"
)
_ASCII_CODES = 128


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, the detected ``secrets`` and the ``redacted`` text.

    Each secret has a ``start``, an ``end`` and a ``kind``, and secrets are sorted by start, then kind.
    Matches of ``SECRET_PATTERNS`` are always reported. Any other long run of key characters is a candidate,
    reported as ``entropy`` (with its ``bits``) if it reaches the threshold of one of the ``char_classes``
    and matches no ``allow_list`` pattern. The default allow list covers words, numbers, placeholders,
    sequential characters, UUIDs, integrity hashes, paths and identifiers.

    Rows are scanned independently with no shuffle, so null ids and duplicate rows are preserved.
    Null and empty texts have no secrets. Time and memory are linear in the text length.
    Empty input returns no rows.
    """
    text = null_to_empty("text")
    spans_by_kind = [
        *(_find_pattern_matches(text, kind) for kind in SECRET_PATTERNS),
        _find_high_entropy_strings(text, char_classes, allow_list),
    ]
    ranked = F.transform(
        F.array(*spans_by_kind),
        lambda spans, rank: F.transform(spans, lambda span: _sort_key(span, rank)),
    )
    secrets = F.sort_array(F.flatten(ranked))["span"].alias("secrets")
    scanned = with_columns_computed_once(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
        secrets,
    )
    return scanned.select(
        "doc_id", "secrets", redact(F.col("text"), F.col("secrets")).alias("redacted")
    )


def max_window_entropy(text: Column, window: int) -> Column:
    """Return an ASCII string's maximum sliding-window entropy in bits per character, or 0 if shorter than ``window``.

    A window's entropy is log w - sum(c log c) / w over its character counts c. Each step decrements one
    count and increments another, so the sum is updated incrementally with two terms. The counts are stored
    as a string with one character per ASCII code, which Spark can update in a single call.
    """
    if not 1 < window < _ASCII_CODES:
        raise ValueError(
            f"window must be between 2 and {_ASCII_CODES - 1}, got {window}"
        )
    increments = F.lit(
        [
            (count + 1) * math.log2(count + 1) - count * math.log2(count or 1)
            for count in range(window)
        ]
    )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        count = F.ascii(F.substr(state["counts"], code + 1, F.lit(1)))
        counts = F.overlay(state["counts"], F.char(count + delta), code + 1)
        return _window_state(
            counts,
            state["sum"] + delta * increments[count + min(delta, 0)],
            state["lowest"],
        )

    def slide_window(codes: Column, state: Column, index: Column) -> Column:
        def update_min(new_state: Column) -> Column:
            min_sum = F.least(
                new_state["lowest"], F.when(index >= window - 1, new_state["sum"])
            )
            return _window_state(new_state["counts"], new_state["sum"], min_sum)

        after_eviction = update_count(
            state, F.zeroifnull(F.get(codes, index - window)), -1
        )
        return eval_once(
            eval_once(
                after_eviction, lambda current: update_count(current, codes[index], 1)
            ),
            update_min,
        )

    # The window is initially filled with code 0, which the first characters evict.
    initial_sum = F.lit(window * math.log2(window))
    initial_state = _window_state(
        F.lit(chr(window).ljust(_ASCII_CODES, "\0")), initial_sum, initial_sum
    )

    def compute_min_sum(codes: Column) -> Column:
        indices = F.transform(codes, lambda _, index: index)
        return F.aggregate(
            indices,
            initial_state,
            lambda state, index: slide_window(codes, state, index),
        )["lowest"]

    return F.round(
        math.log2(window)
        - eval_once(F.transform(F.split(text, ""), F.ascii), compute_min_sum) / window,
        6,
    )


def _window_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
    return F.struct(
        counts.alias("counts"), current_sum.alias("sum"), min_sum.alias("lowest")
    )


def _build_secret_span(match: Column, kind: str, bits: Column) -> Column:
    return F.struct(
        match.start.alias("start"),
        match.end.alias("end"),
        F.lit(kind).alias("kind"),
        bits.alias("bits"),
    )


def _sort_key(span: Column, rank: Column) -> Column:
    return F.struct(span.start.alias("start"), rank.alias("rank"), span.alias("span"))


def _find_pattern_matches(text: Column, kind: str) -> Column:
    matches = find_all(text, SECRET_PATTERNS[kind])
    if kind == "assign":
        # A value that is too short must still consume its text, so the length check cannot be part of the regex.
        matches = F.filter(
            matches,
            lambda match: F.length(F.regexp_extract(match.value, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        )
    return F.transform(
        matches,
        lambda match: _build_secret_span(match, kind, F.lit(None).cast("double")),
    )


def _find_high_entropy_strings(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    min_window = min(char_class.window for char_class in char_classes)
    candidates = find_all(text, f"[{_CANDIDATE_CHARACTERS}]{{{min_window},}}={{0,2}}")
    skip_patterns = [
        *allow_list,
        f"^(?:{SECRET_PATTERNS['access']}|{SECRET_PATTERNS['hex']})$",
    ]

    def null_if_skipped(candidate: Column) -> Column:
        return F.when(
            ~any_of(candidate.rlike(pattern) for pattern in skip_patterns), candidate
        )

    def compute_entropy(candidate: Column) -> Column:
        return F.array_max(
            F.array(
                *[
                    _entropy_above_threshold(candidate, char_class)
                    for char_class in char_classes
                ]
            )
        )

    def to_entropy_span(match: Column) -> Column:
        # One benign path segment does not make the rest safe, so the remainder must match the allow list too.
        remainder = eval_once(
            F.regexp_replace(match.value, _PLAIN_PATH_SEGMENT, ""), null_if_skipped
        )
        return _build_secret_span(
            match,
            ENTROPY_KIND,
            eval_once(
                F.coalesce(null_if_skipped(match.value), remainder), compute_entropy
            ),
        )

    return F.filter(
        F.transform(candidates, to_entropy_span), lambda span: span.bits.isNotNull()
    )


def _entropy_above_threshold(candidate: Column, char_class: CharacterClass) -> Column:
    runs = F.regexp_extract_all(
        candidate, F.lit(f"[{char_class.characters}]{{{char_class.window},}}"), 0
    )
    entropies = F.transform(
        runs, lambda run: max_window_entropy(run, char_class.window)
    )
    return F.array_max(F.filter(entropies, lambda bits: bits >= char_class.min_bits))
