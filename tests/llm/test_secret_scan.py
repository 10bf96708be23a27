"""Test secret scanning against pure-Python regex and entropy references. All credentials are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_docs_df, numbered, write_corpus
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries
from watchmill.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_summary(doc: dict) -> tuple:
    text = doc["text"] or ""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ),
        key=lambda span: span[1],
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc["doc_id"],
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_pattern_spans_match_reference_on_corpus_and_fuzzed_texts(
    spark, corpus, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"= :'\"\n𠀋éx",
        "token",
        "API_KEY",
        "paßword",
        "ſecret",
        "Passwd=",
        "AKIA",
        "Q7" * 4,
        "0123abcdef12",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    docs = numbered(
        [
            *[doc.text for doc in corpus],
            *fuzzed_texts,
            f"𠀋 secret: {'f0' * 13}\n" * 700,
            "a" * 200_000,
        ]
    )
    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, docs))
    pattern_spans = F.expr(
        "array_join(filter(split(spans, ','), span -> span NOT LIKE 'entropy%'), ',')"
    )
    assert_rows_equal(
        findings_df.withColumn("spans", pattern_spans), map(reference_summary, docs)
    )
    assert findings_df.filter(
        f"doc_id < {len(corpus)} AND spans != '' AND n_assign = 0"
    ).isEmpty()


@pytest.mark.parametrize("window", [2, 20])
def test_sliding_window_entropy_matches_brute_force(spark, window):
    def entropy(substring: str) -> float:
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(substring).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(
                string.ascii_letters[: rng.randint(1, 52)], k=rng.randint(1, 90)
            )
        )
        for _ in range(100)
    ]
    expected = [
        max(
            (entropy(text[i : i + window]) for i in range(len(text) - window + 1)),
            default=0,
        )
        for text in texts
    ]
    actual = (
        create_docs_df(spark, numbered(texts))
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), window))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-6)


def test_detects_random_keys_of_each_character_class_and_padded_keys(spark):
    rng, digits = random.Random(3), string.digits
    alphabets = [
        digits + "ABCDEF",
        digits + string.ascii_uppercase,
        digits + string.ascii_lowercase,
    ]
    alphabets.append(digits + string.ascii_letters + "+/")
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    keys.append("z" * 300 + keys[-1] + "z" * 300)
    findings = collect_rows(
        scan_secrets(
            create_docs_df(spark, numbered([f"é {key}." for key in keys]))
        ).orderBy("doc_id")
    )
    spans_per_doc = [
        [(span["start"], span["end"]) for span in row.secrets] for row in findings
    ]
    is_detected = [
        spans == [(2, 2 + len(key))] for spans, key in zip(spans_per_doc, keys)
    ]
    assert sum(is_detected) >= 0.98 * len(keys) and is_detected[-1]


@pytest.mark.parametrize("length", [20, 24, 40])
@pytest.mark.parametrize(
    "alphabet, share",
    [
        (string.digits + string.ascii_letters, 0.98),
        (string.ascii_letters, 0.9),
        (string.ascii_lowercase, 0.75),
        (string.ascii_uppercase, 0.75),
    ],
)
def test_allow_list_preserves_recall_on_short_and_alphabetic_keys(
    spark, alphabet, share, length
):
    # Some synthetic keys resemble words by chance, especially those that are all lowercase or all uppercase.
    rng = random.Random(length)
    docs_df = create_docs_df(
        spark,
        numbered(
            [" ".join("".join(rng.choices(alphabet, k=length)) for _ in range(500))]
        ),
    )
    unfiltered_secrets = scan_secrets(docs_df, allow_list=[]).first().secrets
    assert (
        len(scan_secrets(docs_df).first().secrets)
        >= share * len(unfiltered_secrets)
        > 0
    )


def test_identifiers_without_digits_are_not_flagged(spark):
    identifiers = [
        "findUserByEmailAndPassword",
        "isValidXMLSchemaForUpload",
        "convertURLToFilePathIfKnown",
        "quick+brown+fox+jumps+over+lazy+dogs",
        "MAXIMUM_BACKOFF_WINDOW_LENGTH=",
        "static/html/QuickBrownFox_jumps",
    ]
    assert (
        scan_secrets(create_docs_df(spark, numbered([" ".join(identifiers)])))
        .first()
        .secrets
        == []
    )


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_strings = [
        "f47ac10b-58cc-4372-a567-0e02b2c3d479",
        "sha384-q8i/X+965DzO0rT7abK41JStQIAqVgRVzpbzo5smXKp4YfRvH",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "src/main/v2/QuickBrownFox_jumps_2024",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    key = "Zq81LmX0pWc7Vb3NtY6rKd9Hs"
    docs_df = create_docs_df(
        spark, numbered([" ".join(benign_strings), key, "token=changeme"])
    )
    columns = ["doc_id", "secrets.kind"]
    assert_rows_equal(
        scan_secrets(docs_df).select(*columns),
        [(0, []), (1, ["entropy"]), (2, ["assign"])],
    )
    findings_df = scan_secrets(docs_df, allow_list=[*ALLOW_LIST, "^Zq81"])
    assert_rows_equal(findings_df.select(*columns), [(0, []), (1, []), (2, ["assign"])])
    assert (
        len(scan_secrets(docs_df, allow_list=[]).filter("doc_id = 0").first().secrets)
        >= 4
    )


def test_allow_listed_path_segment_does_not_suppress_adjacent_key(spark):
    key = "Zq81LmX0pWc7Vb3NtY6rKd9Hs"
    paths = [
        f"api/v1/{key}",
        f"api/samples/{key}",
        f"{key}/Example",
        f"12345678/{key}",
        f"api/samples/{key}EXAMPLE",
    ]
    counts_df = scan_secrets(create_docs_df(spark, numbered(paths))).select(
        "doc_id", F.size("secrets")
    )
    assert_rows_equal(counts_df, enumerate([1, 1, 1, 1, 0]))


def test_entropy_spans_match_brute_force(spark):
    def has_high_entropy(candidate: str) -> bool:
        return any(
            round(
                -sum(
                    count / window * math.log2(count / window)
                    for count in Counter(substring).values()
                ),
                6,
            )
            >= min_bits
            for characters, window, min_bits in CHARACTER_CLASSES
            for substring in re.findall(f"(?=([{characters}]{{{window}}}))", candidate)
        )

    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits + "+/_-= é"
    texts = [
        "".join(rng.choices(rng.sample(alphabet, rng.randint(5, 30)), k=150))
        for _ in range(150)
    ]
    candidates = [re.finditer("[0-9A-Za-z+/_-]{20,}={0,2}", text) for text in texts]
    expected = [
        (n, *match.span())
        for n, matches in enumerate(candidates)
        for match in matches
        if has_high_entropy(match[0])
    ]
    findings_df = scan_secrets(
        create_docs_df(spark, numbered(texts)), allow_list=[]
    ).select("doc_id", F.inline("secrets"))
    assert_rows_equal(
        findings_df.filter("kind = 'entropy'").select("doc_id", "start", "end"),
        expected,
    )


def test_redaction_merges_overlapping_secrets(spark):
    redactions = {
        None: None,
        "plain": "plain",
        f"𠀋 token={'9f' * 14} and {'0a' * 12}": "𠀋 <assign> and <hex>",
    }
    findings_df = scan_secrets(create_docs_df(spark, numbered(list(redactions))))
    assert_rows_equal(
        findings_df.select("doc_id", "redacted"), enumerate(redactions.values())
    )
