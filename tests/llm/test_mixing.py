"""Test source targets against a reference water-filling algorithm, and the layout of shards, blocks and epochs."""

import math
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import create_docs_df, split_words
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries
from watchmill.llm.mixing import mix_sources, materialize_mix, permute_index


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def make_skewed_corpus() -> list[dict]:
    """Build a corpus dominated by one source, in which each word encodes its document ID and position."""
    lengths_by_source = {
        "big": [37] * 100 + [900],
        "mid": [50] * 9,
        "tiny": [7, 0],
        None: [23] * 12,
        "unweighted": [40],
    }
    doc_specs = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    return [
        dict(
            doc_id=doc_id,
            source=source,
            text=" ".join(f"{doc_id}/{pos}" for pos in range(length)),
        )
        for doc_id, (source, length) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def uneven(spark):
    docs_df = create_docs_df(spark, make_skewed_corpus() + make_skewed_corpus()[:5])
    weights_df = spark.createDataFrame(
        [("big", 1), ("mid", 1), ("tiny", 2), (None, 1)], "source string, weight int"
    )
    return docs_df, lambda df, **options: mix_sources(
        df, weights_df, block_words=16, blocks_per_shard=64, **options
    )


def test_source_mix_matches_reference_targets(spark, corpus_dir, corpus):
    sizes, sampled_words = Counter(), Counter()
    for doc in corpus:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    mixed_df = queries.source_mix(spark, corpus_dir)
    expected = [
        (
            doc.doc_id,
            len(split_words(doc.text)),
            sizes[doc.source],
            float(targets[doc.source]),
        )
        for doc in corpus
    ]
    assert_rows_equal(mixed_df.drop("taken", "source"), expected)
    for row in collect_rows(mixed_df):
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def spark_hash(*fields: bytes | None) -> int:
    state = 42
    for field in fields:
        state = state if field is None else xxhash.xxh64_intdigest(field, state)
    return state - (state >> 63 << 64)


def test_shard_counts_match_reference_sampling(uneven):
    (docs_df, run_mix), sizes, seed = uneven, Counter(), struct.pack("<i", 0)
    for doc in make_skewed_corpus():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    remaining_blocks = {}
    for source, target in reference_targets(
        sizes, {"big": 1, "mid": 1, "tiny": 2, None: 1, "unweighted": 0}
    ).items():
        epochs, remainder = divmod(round(target), sizes[source])
        remaining_blocks[source] = epochs * math.ceil(sizes[source] / 16) + math.ceil(
            remainder / 16
        )
    sorted_sources = sorted(
        remaining_blocks,
        key=lambda source: (
            spark_hash(source and source.encode(), seed) % 3,
            source or "",
        ),
    )
    block_sources, counts = [
        source for source in sorted_sources for _ in range(remaining_blocks[source])
    ], Counter()
    for slot in range(len(block_sources)):
        source = block_sources[
            spark_hash(struct.pack("<q", slot), seed) % len(block_sources)
        ]
        if remaining_blocks[source]:
            remaining_blocks[source] -= 1
            counts[slot // 64, source] += 1
    counts += {
        (math.ceil(len(block_sources) / 64), source): remainder
        for source, remainder in remaining_blocks.items()
    }
    counts_df = (
        run_mix(docs_df).spans.groupBy("shard", "source").agg(F.count_distinct("slot"))
    )
    assert_rows_equal(counts_df, [(*key, count) for key, count in counts.items()])


def test_small_sources_are_capped_at_three_epochs_and_blocks_are_full(uneven):
    docs_df, run_mix = uneven
    spans = collect_rows(run_mix(docs_df).spans)
    sampled_words = Counter()
    offsets_by_slot = defaultdict(list)
    usage_counts = Counter()
    for span in spans:
        sampled_words[span.source] += span.length
        offsets_by_slot[span.shard, span.slot] += range(
            span.offset, span.offset + span.length
        )
        usage_counts.update(
            (span.doc_id, span.epoch, pos)
            for pos in range(span.start, span.start + span.length)
        )
    assert sampled_words == {
        "tiny": 21,
        None: 828,
        "mid": 1350,
        "big": 5373 - 21 - 828 - 1350,
    }
    assert set(usage_counts.values()) == {1}
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_slot.values()
    )
    assert sum(len(offsets) != 16 for offsets in offsets_by_slot.values()) <= 10

    slots_per_shard = Counter(shard for shard, _ in offsets_by_slot)
    assert slots_per_shard[0] == 64
    assert all(
        (shard, count - 1) in offsets_by_slot
        for shard, count in slots_per_shard.items()
    )
    assert (
        25
        <= len({span.slot for span in spans if (span.shard, span.source) == (0, "big")})
        <= 50
    )


def test_many_small_sources_do_not_cause_shard_skew(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS source", "'a b c d' AS text"
    )
    mix = mix_sources(
        docs_df,
        docs_df.selectExpr("source", "1 AS weight"),
        block_words=2,
        blocks_per_shard=100,
    )
    spans_per_shard = Counter(span.shard for span in collect_rows(mix.spans))
    assert spans_per_shard.total() == 6000 and max(spans_per_shard.values()) <= 150


def test_mix_depends_on_seed_but_not_on_partitioning(uneven, settings):
    docs_df, run_mix = uneven
    baseline = collect_rows(run_mix(docs_df).spans)
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_rows_equal(run_mix(docs_df.repartition(5)).spans, baseline)
    assert (
        collect_rows(run_mix(docs_df, seed=1).spans.filter("shard = 0"))[0]
        not in baseline
    )


def test_materialized_mix_contains_exactly_the_span_words(uneven):
    docs_df, run_mix = uneven
    mix = run_mix(docs_df)
    mixed_docs = collect_rows(materialize_mix(docs_df, mix))
    span_words = [
        f"{s.doc_id}/{pos}"
        for s in collect_rows(mix.spans)
        for pos in range(s.start, s.start + s.length)
    ]
    assert Counter(
        word for doc in mixed_docs for word in split_words(doc.text)
    ) == Counter(span_words)
    full_texts = [doc["text"] for doc in make_skewed_corpus() if doc["source"] == "mid"]
    assert sorted(doc.text for doc in mixed_docs if doc.source == "mid") == sorted(
        full_texts * 3
    )


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_permute_index_is_a_key_dependent_permutation(spark, count):
    permuted = (
        spark.range(count)
        .select(
            *[permute_index(F.col("id"), F.lit(count), F.lit(key)) for key in (1, 2)]
        )
        .collect()
    )
    assert all(sorted(indices) == list(range(count)) for indices in zip(*permuted))
    assert sum(first == second for first, second in permuted) <= 7
