"""Test radix-partitioned exact deduplication against a Python reference that groups by full text."""

import hashlib
import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from tests.llm.corpora import create_docs_df, numbered
from tests.metering import capture_metrics
from tests.support import assert_rows_equal
from watchmill.llm import exact_dedup, queries
from watchmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from watchmill.sources.scratch import materialize


def expected_groups(docs: list[dict]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc in docs:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", doc["text"] or "")].append(
            doc["doc_id"]
        )
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_duplicate_groups_match_python_and_duckdb_references(spark, corpus_dir, corpus):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert_rows_equal(result_df, expected_groups(corpus))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        assert_rows_equal(
            result_df, conn.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
        )


def test_distinguishes_equal_length_texts_differing_by_one_byte_at_any_position(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_WIDEST_DIGIT_BYTES", 21)
    base = "é" * 32
    docs = numbered(
        [
            base,
            *[base[:pos] + "è" + base[pos + 1 :] for pos in range(32)],
            base[:-1] + "è",
            base,
        ]
    )
    assert_rows_equal(
        exact_duplicate_groups(create_docs_df(spark, docs), F.col("text")),
        [row[:-1] for row in expected_groups(docs)],
    )


def test_handles_skewed_texts_and_long_common_prefixes(spark):
    long_prefix = "x" * 300_000
    docs = numbered(
        [
            long_prefix + "a",
            long_prefix + "b",
            long_prefix + "a",
            *["hot  text\n", "hot text "] * 1500,
        ]
    )
    assert_rows_equal(
        drop_exact_duplicates(create_docs_df(spark, docs)).select("doc_id"),
        [(0,), (1,), (3,)],
    )


def test_write_amplification_is_bounded_for_long_duplicates(spark):
    text_bytes = 16 << 20
    text = F.expr(
        f"array_join(transform(sequence(1, {text_bytes // 64}), n -> sha2(string(n + id div 2), 256)), '')"
    )
    with capture_metrics(spark) as baseline_metrics:
        docs = materialize(
            spark.range(2).select(F.col("id").alias("doc_id"), text.alias("text"))
        )
    with capture_metrics(spark) as dedup_metrics:
        assert_rows_equal(
            exact_duplicate_groups(docs, F.col("text")),
            [(0, 0, 2, True), (1, 0, 2, False)],
        )
    assert dedup_metrics.bytes_written < 6 * baseline_metrics.bytes_written


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c")]
    docs = create_docs_df(
        spark, [dict(doc_id=doc_id, text=text) for doc_id, text in rows]
    )
    assert_rows_equal(
        exact_duplicate_groups(docs, F.col("text")),
        [
            *[(1, 1, 4, True)] * 2,
            (2, 1, 4, False),
            (2, 2, 1, True),
            (None, 1, 4, False),
            (None, None, 1, True),
        ],
    )
    assert_rows_equal(drop_exact_duplicates(docs).select("doc_id", "text"), set(rows))
