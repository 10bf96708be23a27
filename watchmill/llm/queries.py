"""Queries that run the operators over a directory's full ``documents`` table. Each takes ``(spark, data_dir)``."""

import os
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.llm.additive_model import AdditiveModel
from watchmill.llm.corpus import (
    in_fold,
    is_held_out,
    read_benchmark,
    read_documents,
    read_labels,
)
from watchmill.llm.exact_dedup import collapse_whitespace, exact_duplicate_groups
from watchmill.llm.language import fit_language_model, identify_languages
from watchmill.llm.lexical_search import build_index, search
from watchmill.llm.licenses import scan_licenses
from watchmill.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    compute_leaf_digest,
    serialize_proof,
)
from watchmill.llm.mixing import mix_sources
from watchmill.llm.packing import pack_pieces
from watchmill.llm.personal_data import (
    HIGH_CONFIDENCE_KINDS,
    fit_and_find_personal_data,
)
from watchmill.llm.quality import fit_quality_model, score_quality
from watchmill.llm.quality_rules import apply_quality_rules
from watchmill.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from watchmill.llm.simhash import find_near_duplicate_groups
from watchmill.llm.spans import format_spans
from watchmill.llm.tokens import tokenize_to_pieces
from watchmill.llm.toxicity import fit_toxicity_model, score_toxicity
from watchmill.operators.ordering import with_global_row_number

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# DuckDB reference implementation of ``exact_duplicates``, which the tests compare against.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matched by the fixed patterns."""
    findings = scan_secrets(read_documents(spark, data_dir))
    pattern_spans = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return findings.select(
        "doc_id",
        *_summarize_spans(pattern_spans, SECRET_PATTERNS),
        format_spans(F.col("secrets")).alias("spans"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    findings = fit_and_find_personal_data(read_documents(spark, data_dir))
    confident_spans = F.filter("spans", lambda span: span.is_certain)
    return findings.select(
        "doc_id",
        *_summarize_spans(confident_spans, HIGH_CONFIDENCE_KINDS),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive category and the matching sentence ids."""
    findings = scan_licenses(read_documents(spark, data_dir))
    return findings.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail result. ``base_failed`` flags the length and trigram rules."""
    rule_results = apply_quality_rules(read_documents(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rule_results.select(
        "doc_id", *count_cols, base_failed, "kept", "covered_share", "longest_repeat"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds of the corpus not held out."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix weighted by ``build_cyclic_weights``."""
    docs = read_documents(spark, data_dir)
    allocations = mix_sources(docs, build_cyclic_weights(docs)).words_taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id with the same whitespace-collapsed text, along with that text's digest."""
    content = collapse_whitespace("text")
    return exact_duplicate_groups(
        read_documents(spark, data_dir),
        content,
        carry=[F.sha2(content, 256).alias("text_sha256")],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item, as candidates for test set contamination."""
    return search(
        build_index(read_documents(spark, data_dir)),
        read_benchmark(spark, data_dir),
        top=10,
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether a copy of the document verifies against the root.

    To demonstrate tamper detection, ASCII letters are lowercased in the copies of a third of the documents.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy_digest = compute_leaf_digest(
        [
            *MANIFEST_FIELDS[:-1],
            F.when(in_fold(0, 3), lowercased).otherwise(F.col("text")),
        ]
    )
    manifest = build_manifest(
        read_documents(spark, data_dir),
        MANIFEST_FIELDS,
        carry=[copy_digest.alias("copy")],
    )
    proof_sha256 = F.sha2(serialize_proof(F.col("proof")), 256).alias("proof_sha256")
    computed_root = compute_root_from_proof(F.col("copy"), F.col("proof")).alias(
        "folded_root"
    )
    proofs = manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, computed_root
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, training on the four fifths not held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select(
        F.isnull("source").alias("is_null"), F.col("source").cast("string")
    ).distinct()
    return with_global_row_number(sources, ["is_null", "source"]).selectExpr(
        "source", "(row_no - 1) % 3 + 1 AS weight"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out set."""
    return fit_quality_model(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~is_held_out()),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces that fit a sequence and add ``ids_crc32``. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_to_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _summarize_spans(spans: Column, kinds: Iterable[str]) -> list[Column]:
    """Return a span count column for each kind, plus a digest of all span positions."""
    counts = [
        (F.size(spans) - F.size(F.array_remove(spans.kind, kind))).cast("bigint")
        for kind in kinds
    ]
    count_cols = [count.alias(f"n_{kind}") for count, kind in zip(counts, kinds)]
    return [*count_cols, F.sha2(format_spans(spans), 256).alias("base_sha256")]
