"""Test every operator and stage with nulls, duplicate rows, conflicting column names and empty input."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, numbered, generate_text
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries
from watchmill.llm.exact_dedup import collapse_whitespace, exact_duplicate_groups
from watchmill.llm.language import fit_language_model, identify_languages
from watchmill.llm.licenses import scan_licenses
from watchmill.llm.merkle import build_manifest
from watchmill.llm.mixing import mix_sources
from watchmill.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    fit_and_find_personal_data,
)
from watchmill.llm.quality import fit_quality_model, score_quality
from watchmill.llm.quality_rules import apply_quality_rules
from watchmill.llm.secret_scan import scan_secrets
from watchmill.llm.simhash import find_near_duplicate_groups
from watchmill.llm.toxicity import fit_toxicity_model, score_toxicity

DISTINCT_ROWS = [
    *numbered(
        [*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(2, 9000)],
        lang="aa",
        source="s",
    ),
    dict(text=generate_text(3, 80)),
    {},
]
ROWS_WITH_DUPLICATES = DISTINCT_ROWS + DISTINCT_ROWS[-4:]
CONFLICTING_COLUMNS = """
    score label features kept keep_id group_size bucket digit rest document row origin size weight epoch taken stretches
    fingerprint component_id ids piece start length offset sequence_id hash rank spans secrets licenses verdict count
    tree member leaf position block width top proof root subroot hashes
""".split()

OPERATORS = {
    "secrets": scan_secrets,
    "licenses": scan_licenses,
    "rules": apply_quality_rules,
    "near": find_near_duplicate_groups,
    "exact": lambda docs: exact_duplicate_groups(docs, collapse_whitespace("text")),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "personal": lambda docs: find_personal_data(docs, fit_span_classifier(docs)),
    "personal-located": fit_and_find_personal_data,
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("*", "doc_id % 2 AS quality"))
    ),
    "manifest": lambda docs: build_manifest(docs, queries.MANIFEST_FIELDS),
    "toxic": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, docs.selectExpr("*", "doc_id % 2 AS toxic"))
    ),
    "mixing": lambda docs: mix_sources(
        docs, queries.build_cyclic_weights(docs)
    ).words_taken(),
}


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *[F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "odd.name")],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_input(spark, name):
    baseline_df = OPERATORS[name](create_docs_df(spark, ROWS_WITH_DUPLICATES))
    assert_rows_equal(
        baseline_df.select("doc_id"),
        DISTINCT_ROWS if name == "mixing" else ROWS_WITH_DUPLICATES,
    )
    assert_rows_equal(
        OPERATORS[name](
            with_conflicting_columns(create_docs_df(spark, ROWS_WITH_DUPLICATES))
        ),
        collect_rows(baseline_df),
    )
    empty_df = OPERATORS[name](create_docs_df(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_input(spark, corpus_dir, name, stage):
    docs = create_docs_df(spark, ROWS_WITH_DUPLICATES)
    wide_docs = with_conflicting_columns(create_docs_df(spark, ROWS_WITH_DUPLICATES))
    baseline_df = stage(spark, docs, corpus_dir)
    result_df = stage(spark, wide_docs, corpus_dir)
    assert not baseline_df.isEmpty()
    if stage is corpus_pipeline.pack_into_sequences:
        assert_rows_equal(result_df, collect_rows(baseline_df))
        assert_rows_equal(
            result_df.where("piece = 0").select("doc_id"), ROWS_WITH_DUPLICATES
        )
    else:
        assert (baseline_df.dtypes, result_df.dtypes) == (docs.dtypes, wide_docs.dtypes)
        assert_rows_equal(
            result_df, collect_rows(with_conflicting_columns(baseline_df))
        )
    assert stage(spark, create_docs_df(spark, []), corpus_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_very_long_text(spark, corpus_dir, name, stage):
    text = generate_text(4, 400_000)
    rows = stage(
        spark, create_docs_df(spark, numbered([text], source="s")), corpus_dir
    ).collect()
    if stage is corpus_pipeline.pack_into_sequences:
        assert sorted(piece.start for piece in rows) == list(
            range(0, sum(piece.length for piece in rows), 4096)
        )
        assert len(rows) > 400_000 / 4096
    else:
        assert [row.text for row in rows] == [text] or (
            stage is corpus_pipeline.filter_by_quality and not rows
        )


@pytest.mark.parametrize("query", [queries.secret_findings, queries.license_findings])
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, corpus_dir, capsys, query):
    query(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert not re.findall("Python|Arrow|Pandas|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
