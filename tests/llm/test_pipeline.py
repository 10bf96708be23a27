"""Test that each pipeline stage is applied to the full output of the previous stage."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import split_words, write_corpus
from tests.metering import capture_metrics
from tests.support import AttrDict, read_table, collect_rows
from watchmill.llm.texts import BATCH_BYTES_CONFIG_KEY, use_small_batches
from watchmill.sources.scratch import materialize


def test_pipeline_end_to_end(spark, corpus_dir, corpus, tmp_path, monkeypatch):
    labels = {label.doc_id: label.quality for label in read_table(corpus_dir, "labels")}
    longest_doc = max(
        (doc for doc in corpus if labels.get(doc.doc_id)), key=lambda doc: doc.n_chars
    )
    near_duplicate = AttrDict(
        longest_doc, doc_id=10**6, text=longest_doc.text + " End."
    )
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append(collect_rows(docs_df))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    stages = [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_corpus(
        tmp_path, [*corpus, near_duplicate], read_table(corpus_dir, "labels")
    )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    pieces = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    _, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    filtered_ids = {doc.doc_id for doc in filtered}
    assert sum(
        (doc_id in filtered_ids) == bool(label) for doc_id, label in labels.items()
    ) > 0.98 * len(labels)
    docs_by_id_desc = sorted(filtered, key=lambda doc: -doc.doc_id)
    min_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", doc.text or ""): doc.doc_id for doc in docs_by_id_desc
    }
    assert sorted(doc.doc_id for doc in exact_deduped) == sorted(
        min_id_by_text.values()
    )
    assert (
        near_duplicate in exact_deduped
        and near_duplicate not in near_deduped
        and len(near_deduped) > len(exact_deduped) - 5
    )

    words_before, words_after = (
        sum(len(split_words(doc.text)) for doc in docs)
        for docs in (near_deduped, mixed)
    )
    assert abs(words_after - words_before) <= 10
    assert all(doc.n_chars == len(doc.text) for doc in mixed)
    copies_per_doc = Counter(doc.doc_id for doc in mixed)
    assert (
        copies_per_doc.keys() < {doc.doc_id for doc in near_deduped}
        and 1 < max(copies_per_doc.values()) <= 3
    )

    assert (
        Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copies_per_doc
    )
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        sum(len(piece.ids) for piece in pieces) / 4 / 4096
    )


@pytest.mark.parametrize(
    ("stage", "share"),
    [
        (corpus_pipeline.remove_exact_copies, 0.3),
        (corpus_pipeline.remove_near_copies, 0.3),
        (corpus_pipeline.mix_to_target_weights, 1.3),
    ],
)
def test_stage_shuffle_bytes_are_bounded_relative_to_text_size(
    spark, corpus_dir, settings, stage, share
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Build synthetic texts from hashes so they don't compress. The last five duplicate the first five.
    text_expr = "array_join(transform(sequence(1, 200), n -> sha2(string(id % 495 * 200 + n), 256)), ' ')"
    docs_df = materialize(
        spark.range(500).selectExpr(
            "id AS doc_id", f"{text_expr} AS text", "string(id % 3) AS source"
        )
    )
    with capture_metrics(spark) as metrics:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
    assert metrics.bytes_shuffled < share * 500 * 200 * 65
    assert stage is corpus_pipeline.mix_to_target_weights or result_df.count() == 495


def test_uses_small_arrow_batches_unless_batch_size_is_configured(spark):
    session = spark.newSession()

    def collect_batch_sizes() -> list[int]:
        use_small_batches(session)
        texts_df = session.range(800, numPartitions=1).selectExpr(
            "lpad(string(id), 10000, 'x') AS text"
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return [row.n for row in sizes_df.collect()]

    default_sizes = collect_batch_sizes()
    assert sum(default_sizes) == 800 and max(default_sizes) < 110
    session.conf.set(BATCH_BYTES_CONFIG_KEY, 16 << 20)
    assert collect_batch_sizes() == [800]


def test_removes_near_duplicates_without_broadcasting_all_anchors(spark, corpus_dir):
    docs_df = materialize(
        spark.range(1000).selectExpr(
            "id AS doc_id", "'made up text ' || id % 900 AS text"
        )
    )
    with capture_metrics(spark) as metrics:
        deduped = collect_rows(
            corpus_pipeline.remove_near_copies(spark, docs_df, corpus_dir)
        )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    assert sorted(doc.doc_id for doc in deduped) == list(range(900))
    assert metrics.most_rows_broadcast <= 1000
