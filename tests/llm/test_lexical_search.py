"""Test ranked search against brute-force BM25, and the k2-treap against a dense matrix."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, numbered, generate_text
from tests.support import assert_rows_equal, read_table
from watchmill.llm.k2_treap import K2Treap
from watchmill.llm.lexical_search import Bm25Params, build_index, search
from watchmill.llm.queries import benchmark_matches
from watchmill.llm.terms import count_terms, count_total_terms

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_ranking(
    docs: list[dict], items: list[tuple], top: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    term_freqs = [
        (doc.get("doc_id"), Counter(tokenize_terms(doc.get("text")))) for doc in docs
    ]
    term_freqs = [
        (doc_id, tf) for doc_id, tf in term_freqs if tf and doc_id is not None
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    length_norms = [
        100 - b + b * tf.total() * len(term_freqs) // total_terms
        for _, tf in term_freqs
    ]
    ranked = []
    for item_id, text in set(items):
        query_terms = set(tokenize_terms(text))
        scores = [
            (
                -sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t in query_terms
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        top_hits = enumerate(sorted(scores)[:top], 1)
        ranked += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in top_hits
            if score
        ]
    return ranked


@settings(deadline=None)
@given(st.lists(st.text()))
def test_term_counts_match_regex_tokenizer(texts):
    encoded = [text.encode() for text in texts]
    term_counts = count_terms(encoded)
    text_term_pairs = zip(
        term_counts.texts.tolist(),
        term_counts.vocabulary.take(term_counts.terms).to_pylist(),
    )
    assert dict(zip(text_term_pairs, term_counts.counts)) == Counter(
        (n, t) for n, text in enumerate(texts) for t in tokenize_terms(text)
    )
    assert count_total_terms(encoded).tolist() == [
        len(tokenize_terms(text)) for text in texts
    ]


@settings(deadline=None)
@given(
    st.integers(1, 70),
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([2, 2**31]),
    st.integers(0, 99),
)
def test_deserialized_treap_top_k_matches_dense_matrix(
    height, width, density, weight_limit, seed
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, weight_limit, (height, width)) * (
        rng.random((height, width)) < density
    )
    matrix[0, -1] = 1
    treap = K2Treap.from_bytes(
        K2Treap.of_points(*np.nonzero(matrix), matrix[matrix > 0]).to_bytes()
    )
    assert sorted(treap.maxima[1:]) == sorted(matrix[matrix > 0])

    rows = rng.permutation(height)[:5]
    row_weights = rng.integers(1, 4, len(rows))
    scores = row_weights @ matrix[rows]
    min_score = max(1, int(np.quantile(scores, rng.random())))
    expected = sorted(
        (-score, column) for column, score in enumerate(scores) if score >= min_score
    )[:4]
    columns, top_scores = treap.best_columns(rows, row_weights, width, 4, min_score)
    assert list(zip(-top_scores, columns)) == expected


def test_treap_prunes_most_ranges_when_one_column_dominates(monkeypatch):
    matrix = np.ones((8, 50_000), int)
    visited_ranges = []
    original_enter = K2Treap._enter
    matrix[[2, 5], 31_337] = 100

    def spy_enter(treap, starts, *args):
        visited_ranges.extend(starts)
        return original_enter(treap, starts, *args)

    monkeypatch.setattr(K2Treap, "_enter", spy_enter)
    treap = K2Treap.of_points(*np.nonzero(matrix), matrix.ravel())
    columns, scores = treap.best_columns(
        np.array([2, 5]), np.array([1, 3]), matrix.shape[1], 1
    )
    assert (columns.tolist(), scores.tolist()) == ([31_337], [400])
    assert len(visited_ranges) < matrix.shape[1] / 20


def test_benchmark_matches_agree_with_reference_ranking(spark, samples):
    sample_dir = str(samples / "sf0.01")
    items = [(item.item_id, item.text) for item in read_table(sample_dir, "benchmark")]
    result_df = benchmark_matches(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(
        result_df, reference_ranking(read_table(sample_dir, "documents"), items)
    )


def test_saved_index_handles_edge_cases_across_shards_and_query_blocks(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 60) for seed in range(30)],
        *["tie tie one"] * 12,
        "ta " * 700_000 + "Needle",
    ]
    docs = [*numbered(texts), *numbered(texts)[3:6], dict(text="one without an id"), {}]
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "TIE", "needle!", "unheard", generate_text(3, 20)]
        ),
        (None, "é"),
        (3, "one"),
        (3, "two"),
    ]
    wide_docs = create_docs_df(spark, docs).select(
        "*", *[F.lit(0).alias(name) for name in ("n", "terms", "score", "odd.name")]
    )
    build_index(wide_docs, Bm25Params(12, 75), shard_bytes=1500).write.parquet(
        str(tmp_path / "index")
    )

    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
        "*", "0 AS query_no", "0 AS doc_id", "0 AS rank"
    )
    assert index_df.count() > 5
    assert_rows_equal(
        search(index_df, queries_df, top=5, block_bytes=100),
        reference_ranking(docs, items, top=5, k1=12, b=75),
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "one")]), ([None, "?!"], [(1, "one")]), (["one"], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, items):
    assert (
        search(
            build_index(create_docs_df(spark, numbered(texts))),
            spark.createDataFrame(items, ITEMS_SCHEMA),
        ).collect()
        == []
    )
