"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.llm.configurations import BinPattern, plan_bins
from watchmill.llm.offsets import add_shuffled_offsets
from watchmill.sources.scratch import materialize

_RUN_COLUMNS = [
    "length",
    "first_rank",
    "ranks",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def pack_pieces(
    pieces: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit ``capacity``.

    The planner only sees a histogram of piece lengths, which has at most ``capacity`` rows. Its bin
    patterns reserve slots for each length. Spark then ranks the pieces of each length, and a piece's
    rank determines its slot. Packing is therefore global across the corpus.

    Input columns are preserved, except that an existing ``sequence_id`` or ``offset`` is replaced. Pieces
    of equal length are ordered by row hash, so reruns are deterministic, and each duplicate row gets its
    own slot. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``. Empty input
    returns no rows.
    """
    is_valid_length = F.col(length_col).between(1, capacity)
    length = (
        F.when(is_valid_length, F.col(length_col))
        .otherwise(0)
        .cast("bigint")
        .alias("length")
    )
    hashed = materialize(
        pieces.select(
            length, F.xxhash64("*").alias("hash"), F.struct("*").alias("piece")
        )
    )
    patterns = plan_bins(dict(hashed.groupBy("length").count().collect()), capacity)

    ranked = add_shuffled_offsets(hashed, ["length"], F.lit(1), ["hash"], "rank")
    index_in_run = F.col("rank") - F.col("first_rank")
    runs = F.broadcast(_build_run_table(pieces.sparkSession, patterns))
    assigned = (
        ranked.join(runs, "length")
        .withColumn("place", index_in_run)
        .filter("place >= 0 AND place < ranks")
    )
    new_cols = {
        "sequence_id": F.expr("first_sequence + place div per_sequence"),
        "offset": F.expr("first_offset + place % per_sequence * length"),
    }
    input_cols = {
        name: F.col("piece")[name] for name in pieces.columns if name not in new_cols
    }
    return assigned.select(
        *[column.alias(name) for name, column in (input_cols | new_cols).items()]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_to_pieces`` rows into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _build_run_table(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table mapping each run of consecutive ranks of a length to its sequences and offsets.

    Every pattern exhausts a configuration or nearly all pieces of a length, so the capacity bounds the table size.
    """
    runs = []
    next_rank = Counter()
    next_sequence_id = 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, count in length_counts.items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    count * num_bins,
                    next_sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * num_bins
            offset += count * length
        next_sequence_id += num_bins
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_RUN_COLUMNS))
