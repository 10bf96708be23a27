"""Detect personal data (PII) with weak supervision.

Regex detectors extract candidate spans, labeling functions vote on them, and a fitted model classifies them.
"""

import json
import operator
import zlib
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import is_true, eval_once
from watchmill.llm.personal_data_rules import (
    DETECTORS,
    LABELING_FUNCTIONS,
    SPAN_FEATURES,
)
from watchmill.llm.spans import find_all, redact
from watchmill.llm.texts import null_to_empty
from watchmill.llm.weak_supervision import LabelModel, fit_label_model
from watchmill.operators.frames import with_columns_computed_once
from watchmill.sources.scratch import materialize

KINDS = list(dict.fromkeys(detector.kind for detector in DETECTORS))
HIGH_CONFIDENCE_KINDS = [detector.kind for detector in DETECTORS if detector.is_certain]

_CONTEXT_CHARACTERS = 40
_LABELER_VOTES = np.array([lf.vote for lf in LABELING_FUNCTIONS])
_MAX_WORD_BYTES = 30


class SpanClassifier(NamedTuple):
    """Fitted vote and feature weights, plus the common corpus words that some votes and features depend on."""

    votes: LabelModel
    everyday_words: list[str]


def everyday_words(texts: DataFrame, max_words: int) -> list[str]:
    """Return the most frequent space-delimited words that are lowercase in at least half of their occurrences."""
    words = texts.select(F.explode(F.split("text", " ")).alias("word"))
    word_counts = (
        words.filter(F.octet_length("word") <= _MAX_WORD_BYTES).groupBy("word").count()
    )
    lowercase_count = F.sum(
        F.when(F.col("word").rlike(r"^\p{Ll}+\z"), F.col("count"))
    ).alias("plain")
    totals = word_counts.groupBy(F.lower("word").alias("word")).agg(
        lowercase_count, F.sum("count").alias("count")
    )
    # Materialize first so the per-task top-k lists are merged on an executor and only the result reaches the driver.
    top_words = materialize(
        totals.filter("2 * plain >= count")
        .orderBy(F.desc("plain"), "word")
        .limit(max_words)
    )
    return [row.word for row in top_words.collect()]


def fit_span_classifier(
    docs: DataFrame, text_col: str = "text", max_words: int = 20_000
) -> SpanClassifier:
    """Estimate the reliability of each of the ``LABELING_FUNCTIONS`` and fit a classifier on all candidate spans.

    No labeled data is required. Candidates with the same detector, votes and features are identical to the
    model, so Spark aggregates them and the fit sees one row per combination, regardless of corpus size.
    The classifier learns to accept candidates with no votes if they resemble those with positive votes.
    All words are counted, and ``max_words`` of them are kept as common words, which are evidence against a name.
    If there are no candidates, every labeling function keeps its prior reliability.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    common_words = everyday_words(texts, max_words)
    return SpanClassifier(
        _fit_label_model(texts.select(F.inline(_extract_candidates(common_words)))),
        common_words,
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanClassifier,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the personal data ``spans`` in its full text, and the ``redacted`` text.

    Each span has a ``start``, ``end``, ``kind`` and model ``probability``. Spans are sorted in ``KINDS``
    order, then by start. Email addresses, IP addresses, card numbers and international phone numbers are
    marked ``is_certain`` and reported if and only if they pass validation. Other candidates must reach
    ``threshold``.

    Rows are scanned independently with no shuffle, so null ids and duplicate rows are preserved. Null
    and empty texts have no spans, and time and memory scale linearly with text length. Empty input
    returns no rows.
    """
    spans = _select_accepted_spans(
        _extract_candidates(model.everyday_words), model.votes, threshold
    ).alias("spans")
    scanned = with_columns_computed_once(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), spans
    )
    return scanned.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def fit_and_find_personal_data(
    docs: DataFrame,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = 20_000,
) -> DataFrame:
    """Fit a classifier on ``docs`` and return their ``doc_id`` and ``spans``, as in ``find_personal_data``.

    The detectors run only once. Candidates are materialized with their signals but without any text, and
    both fitting and scoring read that table. Null, empty and very long texts, duplicate rows and empty
    input are handled as in ``find_personal_data``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    candidates = _extract_candidates(everyday_words(texts, max_words))
    without_text = F.transform(
        candidates, lambda span: span.dropFields("value", "before", "after", "everyday")
    )
    candidates_df = materialize(
        texts.select("doc_id", without_text.alias("candidates"))
    )
    spans = _select_accepted_spans(
        F.col("candidates"),
        _fit_label_model(candidates_df.select(F.inline("candidates"))),
        threshold,
    )
    return with_columns_computed_once(candidates_df, spans.alias("spans")).select(
        "doc_id", "spans"
    )


def _fit_label_model(candidates: DataFrame) -> LabelModel:
    table = candidates.groupBy("finder", "signals").count().toArrow()
    signals = (
        table["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELING_FUNCTIONS) + len(SPAN_FEATURES))
    )
    fired, features = np.split(signals, [len(LABELING_FUNCTIONS)], axis=1)
    detector_one_hot = np.eye(len(DETECTORS))[table["finder"].to_numpy()]
    return fit_label_model(
        fired * _LABELER_VOTES,
        np.hstack([features, detector_one_hot]),
        table["count"].to_numpy(),
    )


def _select_accepted_spans(
    candidates: Column, model: LabelModel, threshold: float
) -> Column:
    """Return the sorted accepted spans: ``is_certain`` candidates must pass validation, others ``threshold``."""
    scored = F.transform(candidates, lambda span: _with_probability(span, model))
    accepted = F.filter(
        scored,
        lambda span: F.when(span.is_certain, span.passes).otherwise(
            span.probability >= threshold
        ),
    )
    return F.sort_array(F.transform(accepted, _sort_key))["span"]


def _extract_candidates(common_words: list[str]) -> Column:
    """Return ``_find_matches`` with ``signals``: a 0/1 flag per labeling function, followed by one per feature."""
    buckets = [[] for _ in range(len(common_words) // 4 + 1)]
    for word in common_words:
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<array<string>>")

    def is_common_word(word: Column) -> Column:
        return F.array_contains(
            hash_table[F.crc32(word.cast("binary")) % len(buckets)], word
        )

    def with_common_word_flags(span: Column) -> Column:
        words = F.when(span.kind == "name", F.split(F.lower(span.value), " "))
        return span.withField("everyday", F.transform(words, is_common_word))

    def with_signals(span: Column) -> Column:
        predicates = [
            *(lf.applies for lf in LABELING_FUNCTIONS),
            *SPAN_FEATURES.values(),
        ]
        return span.withField(
            "signals",
            F.array(
                *[is_true(predicate(span)).cast("int") for predicate in predicates]
            ),
        )

    return F.transform(
        F.transform(_find_matches(), with_common_word_flags), with_signals
    )


@cache
def _find_matches() -> Column:
    """Return the matches of all detectors in the ``text`` column."""
    text = null_to_empty("text")
    prefilters = list(dict.fromkeys(detector.sign for detector in DETECTORS))

    def run_detector(index: int, prefilter_hits: Column) -> Column:
        detector = DETECTORS[index]
        search_text = F.when(
            prefilter_hits[prefilters.index(detector.sign)], text
        ).otherwise("")
        return F.transform(
            find_all(search_text, detector.pattern, _CONTEXT_CHARACTERS),
            lambda match: F.struct(
                *[
                    match[name].alias(name)
                    for name in ("start", "end", "value", "before", "after")
                ],
                F.lit(index).alias("finder"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.is_certain).alias("is_certain"),
                (
                    detector.check(match.value)
                    if detector.check
                    else F.lit(None).cast("boolean")
                ).alias("passes"),
            ),
        )

    return eval_once(
        F.array(*[text.rlike(prefilter) for prefilter in prefilters]),
        lambda prefilter_hits: F.concat(
            *[run_detector(index, prefilter_hits) for index in range(len(DETECTORS))]
        ),
    )


def _with_probability(span: Column, model: LabelModel) -> Column:
    feature_weights, detector_weights = np.split(
        model.trait_weights, [len(SPAN_FEATURES)]
    )
    weights = F.lit(
        [*(model.vote_weights * _LABELER_VOTES).tolist(), *feature_weights.tolist()]
    )
    terms = F.zip_with(span.signals, weights, operator.mul)
    log_odds = F.aggregate(
        terms, F.lit(detector_weights.tolist())[span.finder], operator.add
    )
    return span.withField("probability", 1 / (1 + F.exp(-log_odds)))


def _sort_key(span: Column) -> Column:
    output_span = F.struct(
        *[
            span[name].alias(name)
            for name in ("start", "end", "kind", "is_certain", "probability")
        ]
    )
    return F.struct(
        F.array_position(F.lit(KINDS), span.kind).alias("rank"),
        output_span.alias("span"),
    )
