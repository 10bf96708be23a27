"""Test SimHash fingerprints against a bitwise reference, and anchor blocking against all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tests import graph_model
from tests.llm.corpora import create_docs_df, numbered, generate_text, split_words
from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries, texts
from watchmill.llm.anchors import assign_anchors, find_spanning_edges
from watchmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from watchmill.sources.scratch import materialize


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_bits(rng: random.Random, value: int, num_bits: int) -> int:
    unsigned = value % 2**64 ^ sum(
        1 << position for position in rng.sample(range(64), num_bits)
    )
    return unsigned - (unsigned >> 63 << 64)


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )


def test_near_duplicates_match_reference(spark, corpus_dir, corpus):
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in corpus}
    distinct = set(fingerprints.values())
    component = {
        node: min_node
        for node, min_node, _ in graph_model.components(
            find_near_pairs(distinct, 3), distinct
        )
    }
    members = defaultdict(list)
    for doc_id, value in fingerprints.items():
        members[component[value]].append(doc_id)
    expected = [
        (doc_id, f"{value:016x}", min(members[component[value]]))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, corpus_dir), expected)


def test_shingles_span_segment_boundaries(spark, monkeypatch):
    monkeypatch.setattr(texts, "_SEGMENT", re.compile(rb"(?s).{1,3}\S*"))
    input_texts = [
        *[generate_text(count, count) for count in range(8)],
        "one       two       ",
    ]
    actual = (
        create_docs_df(spark, numbered(input_texts))
        .orderBy("doc_id")
        .select(fingerprint("text"))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == list(
        map(reference_fingerprint, input_texts)
    )


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_links_pairs_at_max_distance_but_not_beyond(spark, max_distance):
    rng = random.Random(max_distance)
    base_values = [flip_bits(rng, 0, 32) for _ in range(1200)]
    pairs = [
        (base, flip_bits(rng, base, max_distance + i % 2))
        for i, base in enumerate(base_values)
    ]
    edges_df = find_spanning_edges(
        create_fingerprints_df(spark, [value for pair in pairs for value in pair]),
        max_distance,
    )
    assert_rows_equal(edges_df, [tuple(sorted(pair)) for pair in pairs[::2]])


def test_tiling_skewed_anchor_preserves_connected_components(spark):
    rng = random.Random(1)
    cluster = {flip_bits(rng, -1, rng.randint(2, 5)) for _ in range(600)}
    edges = [
        tuple(edge)
        for edge in find_spanning_edges(
            create_fingerprints_df(spark, cluster), 3, lot_size=16
        ).collect()
    ]
    assert sorted(graph_model.components(edges)) == sorted(
        graph_model.components(find_near_pairs(cluster, 3))
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster = range(1024)
    assert (
        find_spanning_edges(create_fingerprints_df(spark, cluster), 3).count()
        < len(find_near_pairs(cluster, 3)) / 5
    )


def test_each_fingerprint_half_has_one_home_anchor_and_at_most_sixteen_anchors(spark):
    rng = random.Random(2)
    assignments_df = assign_anchors(
        create_fingerprints_df(
            spark, [0, *[flip_bits(rng, 0, 32) for _ in range(200)]]
        ),
        3,
    )
    counts_df = assignments_df.selectExpr(
        "fingerprint", "int(is_home) AS homes", "1 AS anchors"
    )
    totals = collect_rows(counts_df.groupBy("fingerprint").sum("homes", "anchors"))
    assert {row["sum(homes)"] for row in totals} == {2}
    assert {row["sum(anchors)"] for row in totals} == {2, 17, 32}


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 6000)
    docs_df = create_docs_df(
        spark,
        numbered(
            [generate_text(2, 6000), text + " more", text, text.upper(), None, " "]
        )
        * 2,
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id"), [(0,), (1,), (4,)]
    )


def test_anchor_assignments_of_small_table_are_not_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(1000).selectExpr("xxhash64(id div 2) ^ id % 2 AS fingerprint")
    )
    with capture_metrics(spark) as metrics:
        edges = collect_rows(find_spanning_edges(fingerprints_df, 3))
    assert [edge.src ^ edge.dst for edge in edges] == [1] * 500
    assert metrics.most_rows_broadcast <= 1000


def test_fingerprints_and_edges_are_not_broadcast(spark):
    texts = [generate_text(seed, 6000) for seed in (1, 2)]
    docs_df = create_docs_df(spark, numbered([*texts, texts[0] + " more", texts[1]]))
    with capture_metrics(spark) as metrics:
        assert_rows_equal(
            find_near_duplicate_groups(docs_df).select("doc_id", "component_id"),
            [(0, 0), (1, 1), (2, 0), (3, 1)],
        )
    assert metrics.most_rows_broadcast == 0
