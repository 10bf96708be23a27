"""Candidate pair generation by blocking. Oversized buckets are split rather than cross-joined or dropped.

Probes have the columns ``bucket`` and ``probe``; entries have ``bucket`` and ``entry``. A ``BucketSplitter``
assigns each row to several sub-buckets such that every true match still shares at least one. It takes
the name of the payload column and sets ``is_final`` on rows that cannot be split further.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import union_all
from watchmill.operators.joins import disable_broadcast, salted_join
from watchmill.sources.scratch import materialize

BucketSplitter = Callable[[DataFrame, str], DataFrame]


def generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, split: BucketSplitter, max_bucket_size: int
) -> DataFrame:
    """Pair each ``probe`` with every ``entry`` in its buckets, first splitting those over ``max_bucket_size`` entries.

    A pair is returned once per shared bucket. Oversized buckets that cannot be split further
    are distributed across tasks with a salted join.
    """
    pair_dfs, bucket_keys = [], ["bucket", "is_final"]
    while True:
        probes = split(probes, "probe")
        entries = materialize(split(entries, "entry"))
        oversized = materialize(
            entries.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if oversized.isEmpty():
            return union_all([*pair_dfs, _join_on_bucket(probes, entries)])
        pair_dfs.append(
            _join_on_bucket(probes, entries.join(oversized, bucket_keys, "left_anti"))
        )
        probes = materialize(probes.join(oversized, "bucket", "left_semi"))
        entries = entries.join(oversized, bucket_keys, "left_semi")
        if not oversized.filter("is_final").isEmpty():
            pair_dfs.append(
                _join_on_bucket(probes, entries.filter("is_final"), salted=True)
            )
        entries = entries.filter("NOT is_final")


def _join_on_bucket(
    probes: DataFrame, entries: DataFrame, salted: bool = False
) -> DataFrame:
    probes = probes.select("bucket", "probe")
    entries = entries.select("bucket", "entry")
    pairs = (
        salted_join(probes, entries, ["bucket"])
        if salted
        else disable_broadcast(probes).join(entries, "bucket")
    )
    return pairs.drop("bucket")
