"""Hamming-distance similarity join on 64-bit fingerprints, with a covering code as anchors (Afrati et al., 2014).

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has one
*home* anchor at most one bit away. A string is replicated to each anchor within that radius plus the
distance threshold, so it is compared with every match at that match's home anchor.

On all 64 bits, a threshold of 3 would need about 10,000 copies of each fingerprint. Instead, it is split
into parts so that any matching pair differs by at most 1 bit in at least one part, and each part is joined
with a threshold of 1. Distance 3 then needs two parts of 31 bits, 2 ** 27 anchors and 31 copies.
"""

import operator
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import skew_aware_join, disable_broadcast

_FINGERPRINT_BITS = 64
# Beyond this distance the parts are too short for a code with more than two anchors.
MAX_DISTANCE = 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, lot_size: int = 1024
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on its bigint ``fingerprint`` column. Skewed anchors
    are split into tiles of about ``lot_size`` by ``lot_size``, which are distributed across tasks. Each tile
    emits fewer edges than it has fingerprints, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, got {max_distance}"
        )
    tiles = _build_tiles(assign_anchors(fingerprints, max_distance), lot_size)
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "src bigint, dst bigint"
    ).distinct()


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within 2 bits of one of its parts, with an ``is_home`` flag."""
    num_parts = max_distance // 2 + 1
    parity_bits = (_FINGERPRINT_BITS // num_parts + 1).bit_length() - 1
    code_length = 2**parity_bits - 1
    words = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(range(num_parts)))).alias("part")
    )
    words = words.withColumn(
        "word",
        F.expr(
            f"shiftrightunsigned(fingerprint, part * {code_length}) & {2**code_length - 1}"
        ),
    )
    words = words.withColumn("syndrome", _syndrome(F.col("word"), parity_bits))

    # Flipping two bits whose positions XOR to the syndrome gives a codeword. Position 0 means no flip.
    bit_flips = words.withColumn("one", F.explode(F.lit(list(range(code_length + 1)))))
    bit_flips = bit_flips.withColumn("other", F.expr("one ^ syndrome")).filter(
        "one = 0 OR one < other"
    )
    codeword_expr = (
        "word ^ shiftrightunsigned(shiftleft(1L, one) ^ shiftleft(1L, other), 1)"
    )
    return bit_flips.selectExpr(
        "fingerprint",
        f"({codeword_expr}) * {num_parts} + part AS anchor",
        "one = 0 AS is_home",
    )


def _syndrome(word: Column, parity_bits: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the word's set bits."""
    masks = [
        sum(
            1 << position - 1
            for position in range(1, 2**parity_bits)
            if position >> bit & 1
        )
        for bit in range(parity_bits)
    ]
    parities = [
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, bit)
        for bit, mask in enumerate(masks)
    ]
    return reduce(operator.add, parities)


def _build_tiles(assignments: DataFrame, lot_size: int) -> DataFrame:
    """For each anchor, pair every block of ``residents`` (home rows) with every block of ``members`` (all rows)."""
    anchor_counts = assignments.groupBy("anchor").agg(
        F.count_if("is_home").alias("residents"), F.count("*").alias("members")
    )
    block_counts = anchor_counts.filter("residents > 0 AND members > 1").selectExpr(
        "anchor",
        f"ceil(residents / {lot_size}) AS resident_lots",
        f"ceil(members / {lot_size}) AS member_lots",
    )
    replicated = (
        skew_aware_join(
            disable_broadcast(assignments), block_counts, ["anchor"], "inner"
        )
        .withColumn(
            "as_resident",
            F.expr("explode(if(is_home, array(false, true), array(false)))"),
        )
        .withColumn(
            "own",
            F.expr(
                "pmod(xxhash64(fingerprint), if(as_resident, resident_lots, member_lots)) + 1"
            ),
        )
        .withColumn(
            "facing",
            F.expr("explode(sequence(1, if(as_resident, member_lots, resident_lots)))"),
        )
        .withColumn(
            "tile",
            F.expr(
                "if(as_resident, own * member_lots + facing, facing * member_lots + own)"
            ),
        )
    )
    residents = F.collect_list(
        F.when(F.col("as_resident"), F.col("fingerprint"))
    ).alias("residents")
    members = F.collect_list(F.when(~F.col("as_resident"), F.col("fingerprint"))).alias(
        "members"
    )
    # Use a struct key to force a shuffle. Spark would otherwise reuse the join's partitioning and co-locate an anchor's tiles.
    keyed_by_tile = replicated.withColumn("tile", F.struct("anchor", "tile"))
    return keyed_by_tile.groupBy("tile").agg(residents, members).drop("tile")


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for tile in zip(batch["residents"], batch["members"]):
            residents, members = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((residents[:, None] ^ members).view(np.uint64))
            resident_indices, member_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(resident_indices):
                forests.append(
                    _build_star_edges(
                        residents[resident_indices], members[member_indices]
                    )
                )
        if forests:
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), names=["src", "dst"]
            )


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of edges from the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return np.stack([nodes[parent], nodes])[:, nodes[parent] != nodes]
