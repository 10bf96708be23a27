"""Join strings within an edit distance of two by matching their unedited segments (Li et al., 2011)."""

from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import repartition_evenly
from watchmill.operators.similarity.buckets import generate_candidate_pairs

MAX_EDITS = 2
_NUM_SEGMENTS = 4


class _EditPattern(NamedTuple):
    """Two segment spans containing the edits, and the cumulative length difference (probe - entry) after each."""

    first_start: int
    first_end: int
    second_start: int
    second_end: int
    first_growth: int
    growth: int


def edit_distance_join(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return distinct ``probe`` and ``entry`` pairs with equal ``keys`` and an edit ``distance`` of at most 2.

    Two edits affect at most two of an entry's four segments, so buckets are keyed by two unedited
    segments. Oversized buckets are split in the same way on the remaining text.
    """

    def build_initial_buckets(texts: DataFrame, side: str) -> DataFrame:
        distinct_texts = repartition_evenly(
            texts.select(*keys, side).dropna().distinct()
        )
        return distinct_texts.select(
            F.struct("*").alias(side),
            F.xxhash64(*keys).alias("bucket"),
            F.col(side).alias("rest"),
        )

    pairs = generate_candidate_pairs(
        build_initial_buckets(probes, "probe"),
        build_initial_buckets(entries, "entry"),
        _split_by_unedited_segments,
        max_bucket_size,
    )
    for key in keys:
        pairs = pairs.filter(F.col("probe")[key] == F.col("entry")[key])
    distance = F.levenshtein("probe.probe", "entry.entry", MAX_EDITS)
    return (
        pairs.select("probe.*", "entry.entry", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _enumerate_edit_patterns() -> list[_EditPattern]:
    patterns = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            # Treat adjacent segments as a single span, which needs fewer patterns than two spans.
            patterns += [
                _EditPattern(first, first, first, second + 1, 0, length_delta)
                for length_delta in range(-2, 3)
            ]
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
            patterns += [
                _EditPattern(
                    first,
                    first + 1,
                    second,
                    second + 1,
                    first_delta,
                    first_delta + second_delta,
                )
                for first_delta, second_delta in length_deltas
            ]
    return patterns


def _split_by_unedited_segments(rows: DataFrame, side: str) -> DataFrame:
    """For each edit pattern, key the bucket by the text outside its two spans and keep the spans as ``rest``."""
    patterns = [
        pattern
        for pattern in _enumerate_edit_patterns()
        if side == "probe" or pattern.first_growth == pattern.growth == 0
    ]
    patterns_sql = ", ".join(str(tuple(pattern)) for pattern in patterns)
    rows = rows.selectExpr(
        "*", f"inline(array({patterns_sql})) AS ({', '.join(_EditPattern._fields)})"
    )
    entry_length = F.length("rest") - F.col("growth")

    def get_offset(boundary: str, length_delta: Column | int) -> Column:
        return (
            F.floor(F.col(boundary) * entry_length / _NUM_SEGMENTS).cast("int")
            + length_delta
        )

    # Offsets a to d delimit the edited spans [a, b) and [c, d). The text outside them is unedited.
    with_offsets = rows.select(
        side,
        "rest",
        F.xxhash64(
            "bucket",
            "first_start",
            "first_end",
            "second_start",
            "second_end",
            entry_length,
        ).alias("bucket"),
        get_offset("first_start", 0).alias("a"),
        get_offset("first_end", F.col("first_growth")).alias("b"),
        get_offset("second_start", F.col("first_growth")).alias("c"),
        get_offset("second_end", F.col("growth")).alias("d"),
    )
    return with_offsets.filter("0 <= a AND a <= b AND c <= d").selectExpr(
        side,
        "xxhash64(bucket, left(rest, a), substring(rest, b + 1, c - b), substring(rest, d + 1)) AS bucket",
        "substring(rest, a + 1, b - a) || substring(rest, c + 1, d - c) AS rest",
        f"b - a + d - c <= {MAX_EDITS} AS is_final",
    )
