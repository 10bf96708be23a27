"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.anchors import find_spanning_edges
from watchmill.llm.corpus import keep_representatives
from watchmill.llm.texts import map_texts, split_into_segments
from watchmill.operators.graph.components import connected_components
from watchmill.operators.joins import skew_aware_join, disable_broadcast
from watchmill.sources.scratch import materialize

_HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a bigint: the bits set in more than half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than one
    shingle is treated as a single shingle. Null and texts with no words return zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Documents with the same
    fingerprint collapse into one node, so a group of exact duplicates costs no more than one document.

    Null texts and texts with no words share fingerprint zero. Duplicate rows are preserved. ``component_id``
    is null only if every id in the component is null. Long texts add only hashing cost, since only
    fingerprints are shuffled, and none are collected to the driver. Empty input returns no rows.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        materialize(find_spanning_edges(nodes, max_distance))
    )

    node_components = disable_broadcast(nodes).join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    )
    node_components = node_components.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_nodes = skew_aware_join(
        disable_broadcast(node_components), component_ids, ["component"]
    ).select("fingerprint", "component_id")
    return skew_aware_join(
        disable_broadcast(fingerprints), labeled_nodes, ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``find_near_duplicate_groups``.

    Duplicate rows are returned once, and rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return keep_representatives(
        docs,
        groups.selectExpr("doc_id", "doc_id = component_id AS kept"),
        id_col,
        text_col,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [
        _bitwise_majority(_hash_shingles(text, shingle_words))
        for text in texts.to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the shingle hashes of each segment, including shingles that start in the previous segment."""

    def hash_batch(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            np.uint64,
        )

    words, has_shingle = [], False
    for segment in split_into_segments(text):
        words += segment.lower().split()
        hashes = hash_batch(zip(*[words[shift:] for shift in range(shingle_words)]))
        words, has_shingle = words[len(hashes) :], has_shingle or len(hashes) > 0
        yield hashes
    if words and not has_shingle:
        yield hash_batch([words])


def _bitwise_majority(hash_batches: Iterable[np.ndarray]) -> bytes:
    bit_votes = np.zeros(64, np.int64)
    for hashes in hash_batches:
        bit_votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return np.packbits(bit_votes > 0).tobytes()
