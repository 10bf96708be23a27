"""Read a corpus and filter its documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.operators.joins import split_by_bloom_filter
from watchmill.sources.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, which cover a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir``: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def in_fold(fold: int, num_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether the id's CRC32 modulo ``num_folds`` equals ``fold``. Rows with a null id are in no fold."""
    return (
        F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the one-third holdout excluded from language and quality model training."""
    return in_fold(1, 3, id_col)


def get_usable_labels(
    labels: DataFrame, label_col: str, docs: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return distinct ``doc_id`` and 0/1 ``label`` pairs that match a document, so that only usable labels are sampled."""
    normalized_labels = labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    doc_ids = docs.select(F.col(id_col).alias("doc_id")).distinct()
    # Both sides grow with the corpus, so use a sort-merge join rather than a broadcast.
    return (
        normalized_labels.filter("label IN (0, 1)")
        .distinct()
        .join(doc_ids.hint("merge"), "doc_id", "left_semi")
    )


def keep_representatives(
    docs: DataFrame, dedup_results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop documents whose ``doc_id`` is never marked ``kept`` in ``dedup_results``, which has one row per input row.

    Rows with the same id and text are deduplicated. Rows with a null id cannot match a result, so they are retained.
    Only texts whose id may be dropped or duplicated are shuffled.
    """
    stats_by_id = dedup_results.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize(stats_by_id.filter("NOT kept OR rows > 1"))
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        docs, affected_ids.select(F.col("doc_id").alias(id_col))
    )
    dropped_ids = affected_ids.filter("NOT kept").selectExpr("doc_id AS dropped_id")
    retained_docs = candidate_docs.join(
        dropped_ids, candidate_docs[id_col] == dropped_ids["dropped_id"], "left_anti"
    )
    return unaffected_docs.union(retained_docs.dropDuplicates([id_col, text_col]))
