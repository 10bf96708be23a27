"""Test code lengths against a reference PPM (prediction by partial matching) model, and check held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import create_docs_df, numbered, generate_text, write_corpus
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import context_tree, language, queries
from watchmill.llm.language import code_lengths, fit_language_model, identify_languages

TRAINING_DOCS = [
    dict(doc_id=1, lang="aa", text=generate_text(1, 400)),
    dict(doc_id=2, lang="aa", text="abracadabra"),
    dict(doc_id=3, lang="bb", text=generate_text(2, 400, "zü qu wy ño ij ta")),
    dict(doc_id=4, lang=None, text="unlabelled"),
    dict(doc_id=5, lang="cc", text=None),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(document: str):
        padded = b"\xff" * order + document.encode()
        for pos in range(order, len(padded)):
            yield [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ], padded[pos]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for document in training_texts for pair in iter_contexts(document)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            if candidates := {
                symbol: count
                for symbol, count in context_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def collect_code_lengths(
    spark, texts: list[str], model, **options
) -> list[list[float]]:
    return [
        row.bits
        for row in code_lengths(
            create_docs_df(spark, numbered(texts)), model, **options
        )
        .sort("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_block_and_batch_boundaries(
    spark, monkeypatch, order
):
    model = fit_language_model(create_docs_df(spark, TRAINING_DOCS), order)
    monkeypatch.setattr(context_tree, "_BLOCK_BYTES", 5)
    monkeypatch.setattr(language, "_GRAMS_PER_LOT", 20)
    texts = ["", generate_text(3, 40), "abracadabrx 𠀋", "", "t", ""]
    texts_by_lang = {
        lang: [doc["text"] for doc in TRAINING_DOCS if doc["lang"] == lang]
        for lang in ("aa", "bb")
    }
    expected = [
        [
            reference_code_length(texts_by_lang[lang], text, order)
            for lang in model.languages
        ]
        for text in texts
    ]
    assert np.array(collect_code_lengths(spark, texts, model)) == pytest.approx(
        np.array(expected)
    )


def test_broadcast_limit_does_not_affect_code_lengths(spark):
    model = fit_language_model(create_docs_df(spark, TRAINING_DOCS))
    texts = [generate_text(3, 300), "", "zü 𠀋𠀋𠀋 qu", generate_text(4, 5)]
    no_broadcast, partial_broadcast, full_broadcast = (
        collect_code_lengths(spark, texts, model, max_sent_prices=limit)
        for limit in (0, 200, 10**6)
    )
    assert no_broadcast == partial_broadcast == full_broadcast
    assert (
        0
        < language._most_frequent_ngrams(model.counts, 100).count()
        <= 100
        < model.counts.select("gram").distinct().count()
    )


@pytest.mark.parametrize("context", [b" ta", b"xta", b"\0\0\0"])
def test_next_byte_probabilities_sum_to_one(spark, context):
    ngrams_df = spark.range(256).selectExpr(
        f"{int.from_bytes(context) * 256} + id AS gram"
    )
    costs = np.array(
        [
            row.price
            for row in fit_language_model(create_docs_df(spark, TRAINING_DOCS))
            .prices(ngrams_df)
            .collect()
        ]
    )
    assert np.exp2(-costs / language._FIXED_POINT_SCALE).sum(axis=0) == pytest.approx(
        [1, 1]
    )


def test_held_out_accuracy(spark, corpus_dir, corpus):
    predictions = {
        row.doc_id: row
        for row in collect_rows(queries.predicted_languages(spark, corpus_dir))
    }
    held_out = [doc for doc in corpus if zlib.crc32(str(doc.doc_id).encode()) % 3 == 1]
    assert {doc.doc_id for doc in held_out} == {
        row.doc_id for row in predictions.values() if row.held_out
    }
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in held_out
                if doc.lang
            ]
        )
        > 0.98
    )
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        dict(
            doc_id=n,
            text="ta ri",
            lang="secret" if zlib.crc32(b"%d" % n) % 3 == 1 else "aa",
        )
        for n in range(12)
    ]
    assert_rows_equal(
        queries.predicted_languages(spark, write_corpus(tmp_path, docs)).select(
            "lang_pred"
        ),
        [("aa",)] * 12,
    )


def test_handles_non_alphabetic_text_ties_and_empty_model(spark):
    docs = create_docs_df(spark, numbered([None, "", "12 + 3", "same"]))
    tied_model = fit_language_model(
        create_docs_df(spark, [dict(lang=lang, text="same") for lang in ("zz", "aa")])
    )
    columns = ["doc_id", "lang_pred", "score"]
    assert_rows_equal(
        identify_languages(docs, tied_model).select(*columns),
        [*[(n, "und", 0.0) for n in range(3)], (3, "aa", 0.5)],
    )
    assert_rows_equal(
        identify_languages(docs, fit_language_model(docs)).select(*columns),
        [(n, "und", 0.0) for n in range(4)],
    )


def test_raises_when_max_languages_is_exceeded(spark):
    assert fit_language_model(
        create_docs_df(spark, TRAINING_DOCS), max_languages=2
    ).languages == ["aa", "bb"]
    with pytest.raises(ValueError, match="names 2 languages"):
        fit_language_model(create_docs_df(spark, TRAINING_DOCS), max_languages=1)
