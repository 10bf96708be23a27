"""Exact deduplication by most-significant-digit radix partitioning. Compares raw bytes rather than hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.corpus import keep_representatives
from watchmill.llm.texts import WHITE_SPACE, null_to_empty, to_utf8
from watchmill.operators.frames import union_all
from watchmill.operators.joins import skew_aware_join, split_by_bloom_filter
from watchmill.sources.scratch import materialize

# Texts with a common prefix usually keep matching, so each chunk (radix digit) is larger than the last.
_INITIAL_CHUNK_BYTES = 32
_CHUNK_GROWTH_FACTOR = 64
# Spark cannot store a longer string, so five levels are enough for any text.
_WIDEST_DIGIT_BYTES = 2**31 - 2


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space. Null becomes an empty string."""
    # Skip single spaces to avoid a replacement for nearly every word.
    return F.regexp_replace(
        null_to_empty(text), rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))", " "
    )


def exact_duplicate_groups(
    docs: DataFrame,
    content: Column,
    id_col: str = "doc_id",
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Group rows by identical ``content`` and return each row's ``doc_id``, ``keep_id`` and ``group_size``.

    ``keep_id`` is the group's smallest id, and ``kept`` flags the rows with that id. The named
    columns in ``carry`` are appended to the output.

    Documents are first bucketed by length. Each level splits the buckets on the next chunk of bytes,
    until a bucket holds one document or its texts are exhausted. The first level uses narrow rows and
    resolves most documents; only the rest pass their full text to the next. Bucket counts are
    aggregated and joined back to the rows, so no bucket has to be collected in a single task.

    Null content is treated as empty. Repeated rows are each counted and returned. A null id is
    kept only if the group has no other id. Empty input gives empty output. Memory use is proportional
    to text length, and a very long text with a duplicate is written at most six times.
    """

    def bucket_by_length(rows: DataFrame) -> DataFrame:
        document = F.struct(F.col(id_col).alias("doc_id"), *carry).alias("document")
        texts = rows.select(document, to_utf8(content).alias("rest"))
        return texts.withColumn("bucket", F.length("rest").cast("bigint"))

    prefixes = materialize(
        _take_next_chunk(bucket_by_length(docs), _INITIAL_CHUNK_BYTES).drop("rest")
    )
    colliding_rows = skew_aware_join(
        prefixes, _find_colliding_buckets(prefixes), ["digit", "bucket"], "left_semi"
    )
    unresolved_ids = materialize(colliding_rows.select("document.doc_id").distinct())
    # These ids grow with the corpus, so use a sort-merge join at every scale and never broadcast them.
    unresolved_keys = unresolved_ids.toDF("open_id").hint("merge")
    unique_rows = prefixes.join(
        unresolved_keys,
        prefixes["document.doc_id"].eqNullSafe(unresolved_keys["open_id"]),
        "left_anti",
    )
    resolved_dfs = [unique_rows.select("document")]

    candidate_docs, _ = split_by_bloom_filter(docs, unresolved_ids.toDF(id_col))
    rows = materialize(
        bucket_by_length(
            candidate_docs.join(
                unresolved_keys,
                candidate_docs[id_col].eqNullSafe(unresolved_keys["open_id"]),
                "left_semi",
            )
        )
    )
    chunk_bytes = _INITIAL_CHUNK_BYTES
    while True:
        chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, _WIDEST_DIGIT_BYTES)
        rebucketed = _split_buckets(_take_next_chunk(rows, chunk_bytes))
        resolved_dfs.append(
            rebucketed.filter("bucket IS NULL").select(
                "document", "keep_id", "group_size"
            )
        )
        rows = rebucketed.filter("bucket IS NOT NULL").select(
            "document", "rest", "bucket"
        )
        if rows.isEmpty():
            return _select_result_columns(union_all(resolved_dfs))


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate documents on their whitespace-collapsed text, keeping the smallest id in each group.

    Null and empty texts form one group. Repeated rows are returned once, and rows with a null id are retained.
    """
    return keep_representatives(
        docs,
        exact_duplicate_groups(docs, collapse_whitespace(text_col), id_col),
        id_col,
        text_col,
    )


def _take_next_chunk(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    return rows.withColumns(
        {
            "digit": F.substring("rest", 1, chunk_bytes),
            "rest": F.substr("rest", F.lit(chunk_bytes + 1)),
        }
    )


def _find_colliding_buckets(rows: DataFrame) -> DataFrame:
    aggregates = [
        F.min("document.doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    ]
    return rows.groupBy("bucket", "digit").agg(*aggregates).filter("group_size > 1")


def _split_buckets(rows: DataFrame) -> DataFrame:
    """Assign each row to a child bucket keyed by ``bucket`` and ``digit``. Resolved rows get a null ``bucket``."""
    # Materialize the child buckets before use, so that a task retry cannot assign different ids.
    child_buckets = materialize(
        _find_colliding_buckets(rows).withColumn(
            "child", F.monotonically_increasing_id()
        )
    )
    is_unresolved = F.col("child").isNotNull() & (F.length("rest") > 0)
    next_level_cols = [
        F.when(is_unresolved, F.col("child")).alias("bucket"),
        F.when(is_unresolved, F.col("rest")).alias("rest"),
    ]
    joined = rows.join(child_buckets, ["bucket", "digit"], "left")
    return materialize(
        joined.select("document", "keep_id", "group_size", *next_level_cols)
    )


def _select_result_columns(resolved: DataFrame) -> DataFrame:
    """Select the output columns, filling in ``keep_id`` and ``group_size`` for rows with no duplicates."""
    doc_id, *passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in resolved.schema["document"].dataType.names
    )
    keep_id = F.coalesce("keep_id", doc_id)
    group_size = F.coalesce("group_size", F.lit(1)).alias("group_size")
    return resolved.select(
        doc_id,
        keep_id.alias("keep_id"),
        group_size,
        keep_id.eqNullSafe(doc_id).alias("kept"),
        *passthrough_cols,
    )
