"""Toxicity classifier based on a factorization machine over hashed terms.

A rude word and a mention of a group are often harmless separately but abusive together. A linear
model cannot capture this, whereas a factorization machine's pairwise interactions can.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.corpus import get_usable_labels
from watchmill.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from watchmill.llm.terms import count_terms, group_by_text
from watchmill.llm.texts import map_texts
from watchmill.operators.frames import union_all
from watchmill.sources.scratch import materialize

_HASH_BITS = 31
# Prefix lengths for stemming. Longer terms also emit their prefixes, so inflections of a word share features.
_STEM_BYTES = (4, 6)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Minimum feature scale. A term that is uninformative alone may still need a weight to offset its interactions.
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are the term ``hashes``, sorted in ascending order."""

    hashes: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 text is toxic."""
        row_indices, feature_indices = _lookup_feature_indices(
            *extract_term_hashes(texts), self.hashes
        )
        return pa.array(
            self.machine.probabilities(row_indices, feature_indices, len(texts)),
            pa.float64(),
        )


def extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for the distinct terms and stems of each full text, after Unicode lowercasing."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.large_string())), _NON_ASCII_SEPARATORS, " "
    )
    term_counts = count_terms(normalized.cast(pa.large_binary()).to_pylist())
    stems = [
        pc.binary_slice(term_counts.vocabulary, 0, size).dictionary_encode()
        for size in _STEM_BYTES
    ]
    hash_lookups = [
        _hash_terms(term_counts.vocabulary),
        *[_hash_terms(stem.dictionary)[stem.indices.to_numpy()] for stem in stems],
    ]
    packed_keys = np.sort(
        np.concatenate(
            [
                term_counts.texts << _HASH_BITS | lookup[term_counts.terms]
                for lookup in hash_lookups
            ]
        )
    )
    return np.divmod(packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << _HASH_BITS)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_terms: int = 2048,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a binary classifier on at most ``max_rows`` documents labelled 0 or 1.

    The sample is stratified: each class fills up to half of it, selected by id hash, and the bias is
    then corrected for the true class proportions. Term hashing, counting and selection of up to
    ``max_terms`` features run in Spark. Only one bit per feature and sampled row is collected to the
    driver, regardless of text length.

    Null labels and labels without a matching document are ignored, and duplicate rows count once. With
    no labels, for example on an empty table, every text scores 0.5.
    """
    usable_labels = materialize(get_usable_labels(labels, label_col, docs, id_col))
    sample = F.broadcast(_sample_per_label(usable_labels, max_rows))
    examples = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).join(sample, "doc_id")
    examples = examples.select(
        "doc_id",
        "label",
        map_texts("text", _term_hashes_per_text, "array<int>").alias("hashes"),
    )
    examples = materialize(examples.distinct())

    sample_counts = _count_labels(examples)
    total_counts = _count_labels(usable_labels)
    hashes, scales = _select_features(examples, sample_counts, max_terms)

    @F.arrow_udf("binary")
    def pack_features(hash_lists: pa.Array) -> pa.Array:
        feature_mask = np.zeros((len(hash_lists), len(hashes)), bool)
        feature_mask[
            _lookup_feature_indices(
                pc.list_parent_indices(hash_lists).to_numpy(),
                hash_lists.flatten().to_numpy(),
                hashes,
            )
        ] = True
        return pa.array(
            [row.tobytes() for row in np.packbits(feature_mask, axis=1)], pa.binary()
        )

    # Multiple texts may share an id, so reapply the row limit after the join.
    table = _sample_per_label(
        examples.withColumn("hashes", pack_features("hashes")), max_rows
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    packed_features = np.frombuffer(
        b"".join(table["hashes"].to_pylist()), np.uint8
    ).reshape(len(table), -(-len(hashes) // 8))
    train_labels = table["label"].to_numpy()
    machine = fit_factorization_machine(packed_features, train_labels, scales, training)
    downsample_factors = [
        max(total / max(np.sum(train_labels == label), 1), 1)
        for label, total in enumerate(total_counts)
    ]
    return ToxicityModel(
        hashes,
        replace(
            machine,
            bias=machine.bias + math.log(downsample_factors[1] / downsample_factors[0]),
        ),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is toxic.

    Null is scored like an empty text, using only the bias. Memory use is proportional to text length,
    and abusive content in a long text is not diluted by the rest of it.
    """
    return map_texts(text, model.probabilities, "double")


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every input row, including duplicates and regardless of its id."""
    return docs.select(
        F.col(id_col).alias("doc_id"), toxicity_score(text_col, model).alias("score")
    )


def drop_toxic_documents(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ``toxicity_score`` is below ``threshold``. Each row is scored independently on its text."""
    return docs.filter(toxicity_score(text_col, model) < threshold)


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, terms.to_pylist()), np.int64) % (
        1 << _HASH_BITS
    )


def _term_hashes_per_text(texts: pa.Array) -> pa.Array:
    row_indices, hashes = extract_term_hashes(texts)
    return group_by_text(pa.array(hashes, pa.int32()), row_indices, len(texts))


def _lookup_feature_indices(
    row_indices: np.ndarray, hashes: np.ndarray, feature_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of the hashes found in ``feature_hashes``."""
    feature_indices = (
        pc.index_in(hashes.astype(np.int64), pa.array(feature_hashes, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    return row_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    sort_cols = [F.xxhash64("doc_id"), *df.columns]
    return union_all(
        df.filter(F.col("label") == label).orderBy(*sort_cols).limit(max_rows // 2)
        for label in (0, 1)
    )


def _count_labels(df: DataFrame) -> list[int]:
    return list(
        df.agg(*[F.count_if(F.col("label") == label) for label in (0, 1)]).first()
    )


def _select_features(
    examples: DataFrame, class_sizes: list[int], max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the term hashes to use as features and return them with their scales.

    Three quarters are the top terms by chi-squared score against the label. The rest are the most frequent
    terms, since a term may matter only through interactions. Each scale is the absolute log odds ratio.
    """
    clean = F.col("clean").cast("double")
    toxic = F.col("toxic").cast("double")
    by_hash = examples.select("label", F.explode("hashes").alias("hash")).groupBy(
        "hash"
    )
    counts = by_hash.agg(
        F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")
    )
    counts = materialize(counts.filter(clean + toxic > 1))
    chi2_denominator = (clean + toxic) * (sum(class_sizes) + 1 - clean - toxic)
    top_by_chi2 = counts.orderBy(
        -((toxic * class_sizes[0] - clean * class_sizes[1]) ** 2) / chi2_denominator,
        "hash",
    ).limit(max_terms * 3 // 4)
    top_by_frequency = counts.orderBy(-clean - toxic, "hash").limit(max_terms // 4)

    priors = [(size + 1) / (sum(class_sizes) + 2) for size in class_sizes]
    odds = [
        (count + prior) / (size - count + prior)
        for count, size, prior in zip((clean, toxic), class_sizes, priors)
    ]
    scale = F.greatest(F.abs(F.ln(odds[1] / odds[0])), F.lit(_MIN_SCALE))
    selected = (
        top_by_chi2.union(top_by_frequency)
        .select("hash", scale.alias("scale"))
        .toArrow()
    )
    hashes, unique_indices = np.unique(selected["hash"].to_numpy(), return_index=True)
    return hashes, selected["scale"].to_numpy()[unique_indices]
