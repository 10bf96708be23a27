"""Top-k BM25 search in integer arithmetic, using K2-treaps over the term-document matrix as the index.

The corpus is split into *shards* within each partition, so no text or posting is shuffled. A shard's matrix
has a row per term and a column per document, and each entry is the term's *impact* in that document: the
part of its score that does not depend on IDF. Queries run against all shards, one block at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchmill.llm.k2_treap import K2Treap
from watchmill.llm.offsets import add_shuffled_offsets
from watchmill.llm.terms import count_terms, group_by_text, count_total_terms
from watchmill.llm.texts import chunks, map_texts, null_to_empty, to_utf8
from watchmill.operators.frames import union_all
from watchmill.operators.joins import semi_join, skew_aware_join
from watchmill.operators.ordering import page_per_group
from watchmill.sources.scratch import materialize

_SHARD_SCHEMA = (
    "doc_ids array<bigint>, terms array<binary>, holders array<bigint>, treap binary"
)
_HITS_SCHEMA = pa.schema(dict(query_no=pa.int64(), doc_id=pa.int64(), score=pa.int64()))


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation."""

    k1_tenths: int = 8
    b_percent: int = 90

    def length_norms(
        self, lengths: Iterable[int], num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return 1 - b + b * length / average length for each document length, in hundredths."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * num_docs // total_length
                for n in lengths
            ]
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return tf / (tf + k1 * length norm), in millionths."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_norms)
        )


def build_index(
    docs: DataFrame,
    bm25: Bm25Params = Bm25Params(),
    shard_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index all terms of all documents, returning one row per shard of about ``shard_bytes`` of text.

    The index can be written as plain Parquet, read back and passed to ``search``. Each shard has
    its ``doc_ids`` in ascending order, its ``terms`` by descending document frequency, those
    frequencies in ``holders``, and its serialised ``treap``.

    Rows without an integer id or without terms, such as null or empty text, are skipped. Duplicate rows are
    indexed as separate documents. Long texts are not split, so a shard's memory use grows with their length.
    Empty input returns no shards.
    """
    text = to_utf8(F.make_valid_utf8(null_to_empty(text_col)))
    texts = docs.select(
        F.col(id_col).try_cast("bigint").alias("doc_id"), text.alias("text")
    ).dropna()
    length = map_texts(
        F.col("text").cast("string"),
        lambda chunk: pa.array(count_total_terms(chunk.to_pylist())),
        "bigint",
    )
    num_docs, total_length = (
        texts.select(length.alias("n"))
        .agg(F.count_if(F.col("n") > 0), F.sum("n"))
        .first()
    )

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_into_shards(batches, shard_bytes):
            doc_ids, lengths, shard_texts = zip(*sorted(rows))
            yield _build_shard_index(
                doc_ids,
                shard_texts,
                bm25.length_norms(lengths, num_docs, total_length),
                bm25,
            )

    return materialize(texts.mapInArrow(index_shards, _SHARD_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    block_bytes: int = 1 << 20,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each query's ``top`` documents with a positive score: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    The score is the sum, over the query's distinct terms, of impact times floor(1000 ln((2N + 2) / (2 df + 1))),
    where df is the term's document frequency among N documents. Results are exact, and ties go to the smaller id.

    Queries are sent to the shards in blocks of about ``block_bytes`` of text, which bounds the broadcast
    size; a longer query produces a larger block. Each distinct row is a query, even if its id is null or
    duplicated. Queries with null or empty text return no hits, as do all queries against an empty index.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, got {top}")
    query_df = (
        queries.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
        .where("text != ''")
        .distinct()
    )
    # Each query is numbered by its cumulative byte offset, so the number also determines its block.
    query_df = add_shuffled_offsets(
        materialize(query_df),
        [],
        F.octet_length("text"),
        ["item_id", "text"],
        "query_no",
    )
    terms = map_texts("text", _distinct_terms, "array<binary>")
    query_df = materialize(query_df.select("query_no", "item_id", terms.alias("terms")))
    weighted_terms = _compute_term_weights(
        query_df.select("query_no", F.explode("terms").alias("term")), index
    )
    weighted_terms = materialize(
        weighted_terms.withColumn("block", F.expr(f"query_no div {block_bytes}")),
        partition_by=["block"],
    )

    def search_block(block: int) -> DataFrame:
        block_terms = (
            weighted_terms.where(F.col("block") == block)
            .toArrow()
            .sort_by("query_no")
            .combine_chunks()
        )
        hits = index.drop("holders").mapInArrow(
            partial(_search_shards, asked=block_terms, top=top),
            from_arrow_schema(_HITS_SCHEMA),
        )
        return materialize(
            page_per_group(hits, ["query_no"], [-F.col("score"), "doc_id"], top)
        )

    ranked = union_all(
        map(
            search_block,
            range((weighted_terms.agg(F.max("block")).first()[0] or 0) + 1),
        )
    )
    return ranked.join(query_df, "query_no").selectExpr(
        "item_id", "int(row_no) AS rank", "doc_id", "score"
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield one list of (id, term count, text) tuples per shard, skipping documents without terms."""
    rows, size = [], 0
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in (chunk.to_pylist() for chunk in chunks(batch["text"])):
            for text, length, doc_id in zip(
                texts, count_total_terms(texts).tolist(), doc_ids
            ):
                if length:
                    rows.append((doc_id, length, text))
                    size += len(text)
                if size >= shard_bytes:
                    yield rows
                    rows, size = [], 0
    if rows:
        yield rows


def _build_shard_index(
    doc_ids: tuple, texts: tuple, length_norms: np.ndarray, bm25: Bm25Params
) -> pa.RecordBatch:
    postings = count_terms(texts)
    doc_freqs = np.bincount(postings.terms)
    # Rare terms have the highest weights. Grouping them makes their subtrees shallow, so a search can prune most ranges.
    term_order = np.argsort(-doc_freqs, kind="stable")
    impacts = bm25.impacts(postings.counts, length_norms[postings.texts])
    treap = K2Treap.of_points(
        np.argsort(term_order)[postings.terms], postings.texts, impacts
    )
    arrays = {
        "doc_ids": pa.array(doc_ids, pa.int64()),
        "terms": postings.vocabulary.take(term_order),
        "holders": pa.array(doc_freqs[term_order]),
    }
    shard_row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch(shard_row | {"treap": [treap.to_bytes()]})


def _distinct_terms(texts: pa.Array) -> pa.Array:
    postings = count_terms(texts.to_pylist())
    return group_by_text(
        postings.vocabulary.take(postings.terms), postings.texts, len(texts)
    )


def _compute_term_weights(asked: DataFrame, index: DataFrame) -> DataFrame:
    """Add the corpus-wide IDF ``weight`` to each query ``term`` in ``asked``, dropping terms that cannot affect a score."""
    num_docs = index.agg(F.sum(F.size("doc_ids"))).scalar()
    shard_doc_freqs = semi_join(
        index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
            "term", "holders"
        ),
        asked,
        ["term"],
    )
    idf = F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * F.col("df") + 1)))
    weights = (
        shard_doc_freqs.groupBy("term")
        .agg(F.sum("holders").alias("df"))
        .select("term", idf.alias("weight"))
    )
    return skew_aware_join(asked, weights.where("weight > 0"), ["term"], "inner")


def _search_shards(
    batches: Iterator[pa.RecordBatch], asked: pa.Table, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits across one task's shards. Earlier hits set the score threshold for the next shard."""
    query_nos, query_starts = np.unique(asked["query_no"].to_numpy(), return_index=True)
    indices_by_query = np.split(np.arange(len(asked)), query_starts[1:])
    weights = asked["weight"].to_numpy()
    hits_by_query: dict[int, list[tuple[int, int]]] = {
        query_no: [] for query_no in query_nos.tolist()
    }
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        treap = K2Treap.from_bytes(shard["treap"].as_py())
        doc_ids = shard["doc_ids"].values.to_numpy()
        term_rows = (
            pc.index_in(asked["term"], shard["terms"].values).fill_null(-1).to_numpy()
        )
        for top_hits, indices in zip(hits_by_query.values(), indices_by_query):
            if len(indices := indices[term_rows[indices] >= 0]):
                min_score = top_hits[-1][1] if len(top_hits) == top else 1
                columns, scores = treap.best_columns(
                    term_rows[indices], weights[indices], len(doc_ids), top, min_score
                )
                shard_hits = zip(doc_ids[columns].tolist(), scores.tolist())
                top_hits[:] = sorted(
                    [*top_hits, *shard_hits], key=lambda hit: (-hit[1], hit[0])
                )[:top]
    hits = [
        dict(zip(_HITS_SCHEMA.names, (query_no, *hit)))
        for query_no, top_hits in hits_by_query.items()
        for hit in top_hits
    ]
    yield pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)
