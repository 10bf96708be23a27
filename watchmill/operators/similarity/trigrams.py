"""Trigram similarity self-join using prefix filtering (Bayardo et al., 2007)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import eval_once
from watchmill.functions.text import char_ngrams
from watchmill.operators.frames import repartition_evenly, with_columns_computed_once
from watchmill.operators.joins import skew_aware_join
from watchmill.operators.similarity.buckets import generate_candidate_pairs
from watchmill.sources.scratch import materialize

# Maximum number of trigrams in a bucket key, and approximate maximum number of buckets per text.
_MAX_KEY_GRAMS = 8
_MAX_BUCKETS = 1024
# Sets whose sizes are within this factor may share a bucket.
_SIZE_CLASS_RATIO = 1.25
# The 64-bit columns of a text's bitmap, in which each trigram sets one bit.
_BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]


def trigram_self_join(
    texts: DataFrame, threshold: float, max_bucket_size: int = 1000
) -> DataFrame:
    """Return pairs of distinct ``text`` values whose trigram Jaccard ``similarity`` is at least ``threshold``.

    Each pair has ``text_a`` < ``text_b``. Trigrams are sorted by ascending frequency. At most ``slack``
    of a text's trigrams can be missing from a match, so the first shared trigram is among its
    first slack + 1. Oversized buckets are split by the next shared trigram.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, got {threshold}"
        )
    min_similarity = Fraction(str(threshold))
    max_diff_fraction = (1 - min_similarity) / (1 + min_similarity)
    trigram_sets = materialize(_build_ranked_trigrams(texts))
    # The probe is the larger set of a pair, so the entry needs less slack.
    pairs = generate_candidate_pairs(
        _build_probes(trigram_sets, 1 - min_similarity),
        _build_entries(trigram_sets, max_diff_fraction),
        _split_by_next_gram,
        max_bucket_size,
    )

    # The Hamming distance between two bitmaps is a lower bound on the number of trigrams found in only one text.
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(probe.{name} ^ entry.{name})" for name in _BITMAP_COLUMNS
        )
    )
    candidates = pairs.filter(
        hamming_distance
        <= _floor_fraction(F.expr("probe.size + entry.size"), max_diff_fraction)
    )
    candidates = candidates.filter(
        "entry.size < probe.size OR entry.size = probe.size AND entry.text < probe.text"
    )
    text_pairs = candidates.selectExpr(
        "least(probe.text, entry.text) AS text_a",
        "greatest(probe.text, entry.text) AS text_b",
    )
    scored = with_columns_computed_once(
        text_pairs.distinct(),
        _jaccard_similarity(F.col("text_a"), F.col("text_b")).alias("similarity"),
    )
    return scored.filter(F.col("similarity") >= threshold)


def _jaccard_similarity(left: Column, right: Column) -> Column:
    return eval_once(
        F.array(char_ngrams(left, 3), char_ngrams(right, 3)),
        lambda grams: F.size(F.array_intersect(grams[0], grams[1]))
        / F.size(F.array_union(grams[0], grams[1])),
    )


def _floor_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``floor(count * fraction)`` with integer arithmetic so that rounding never drops a borderline pair."""
    return F.call_function(
        "div", count * fraction.numerator, F.lit(fraction.denominator)
    ).cast("int")


def _size_class(size: Column) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, size))


def _build_probes(trigram_sets: DataFrame, slack_fraction: Fraction) -> DataFrame:
    size = F.col("size")
    slack = _floor_fraction(F.col("size"), slack_fraction)
    candidate_size_classes = F.explode(
        F.sequence(_size_class(size - slack), _size_class(size))
    )
    return _build_initial_buckets(
        trigram_sets, "probe", candidate_size_classes, slack, F.lit(_MAX_KEY_GRAMS)
    )


def _build_entries(trigram_sets: DataFrame, slack_fraction: Fraction) -> DataFrame:
    slack = _floor_fraction(F.col("size"), slack_fraction)
    # Each additional key trigram multiplies a text's bucket count by up to slack + 1.
    key_gram_limit = F.floor(F.log(F.lit(_MAX_BUCKETS)) / F.log(slack + 1.5)).cast(
        "int"
    )
    num_key_grams = F.least(F.greatest(key_gram_limit, F.lit(1)), F.lit(_MAX_KEY_GRAMS))
    return _build_initial_buckets(
        trigram_sets, "entry", _size_class(F.col("size")), slack, num_key_grams
    )


def _build_initial_buckets(
    trigram_sets: DataFrame,
    side: str,
    bucket: Column,
    slack: Column,
    num_key_grams: Column,
) -> DataFrame:
    return trigram_sets.select(
        F.struct("text", "size", *_BITMAP_COLUMNS).alias(side),
        bucket.alias("bucket"),
        F.slice("grams", 1, slack + num_key_grams).alias("rest"),
        slack.alias("slack"),
    )


def _build_ranked_trigrams(texts: DataFrame) -> DataFrame:
    """Return each distinct text with its hashed ``grams`` by ascending frequency, their count and their bitmap."""
    distinct_texts = repartition_evenly(texts.select("text").distinct())
    grams = distinct_texts.withColumn(
        "gram", F.explode(F.array_distinct(char_ngrams(F.col("text"), 3)))
    )
    grams = grams.withColumn("gram", F.xxhash64("gram"))
    word_index = F.pmod(F.shiftright("gram", 6), len(_BITMAP_COLUMNS))
    mask = F.expr("shiftleft(1L, int(gram & 63))")
    return (
        skew_aware_join(grams, grams.groupBy("gram").count(), ["gram"])
        .groupBy("text")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            ),
            F.count("*").alias("size"),
            *[
                F.bit_or(F.when(word_index == i, mask).otherwise(0)).alias(name)
                for i, name in enumerate(_BITMAP_COLUMNS)
            ],
        )
    )


def _split_by_next_gram(rows: DataFrame, side: str) -> DataFrame:
    """Split buckets by each trigram that could be the next shared one. Each skipped trigram decrements ``slack``."""
    return rows.select(
        "*", F.posexplode(F.expr("slice(rest, 1, slack + 1)")).alias("skipped", "gram")
    ).selectExpr(
        side,
        "xxhash64(bucket, gram) AS bucket",
        "size(rest) - 1 <= slack AS is_final",
        "slice(rest, skipped + 2, size(rest)) AS rest",
        "slack - skipped AS slack",
    )
