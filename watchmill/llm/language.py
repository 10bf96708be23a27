"""Language identification: assign each text the language whose model compresses it best (Teahan, 2000).

The context trees grow with the corpus, so they are stored in a table and never pruned. Tasks build them
one subtree at a time to compute an n-gram's *cost* (``price``): the code length of its last byte in each language.
"""

import operator
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import eval_once
from watchmill.llm.context_tree import MAX_ORDER, ContextTree, iter_ngram_blocks
from watchmill.llm.texts import chunks, map_texts, null_to_empty, to_utf8
from watchmill.operators.frames import union_all, with_columns_computed_once
from watchmill.operators.joins import skew_aware_join
from watchmill.sources.scratch import materialize

UNDETERMINED = "und"
_CHUNK_BYTES = 8 << 20
_SHARED_CONTEXT_ORDER = 1
_GRAMS_PER_LOT = 100_000
# Costs are fixed-point integers with this many units per bit, so sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1 << 24


class LanguageModel(NamedTuple):
    """A context tree of depth ``order`` and a prior cost in bits for each of the ``languages``.

    ``counts`` holds the ``count`` of every ``gram`` per ``lang``. ``trunks`` are the trees truncated to
    one-byte contexts, so each has at most 256 * 256 leaves regardless of corpus size.
    """

    languages: list[str]
    prior_bits: list[float]
    order: int
    counts: DataFrame
    trunks: list[ContextTree]

    def prices(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its cost in each language, as the ``price`` array.

        A subtree holds all contexts that end in the same two bytes, which at order 3 is at most 256 * 256
        n-grams per language. Subtrees are hashed into buckets, and each n-gram is scored in its subtree's bucket.
        """
        subtree_key = F.shiftright("gram", 8).bitwiseAND(
            256 ** (_SHARED_CONTEXT_ORDER + 1) - 1
        )
        bucket = F.pmod(
            F.xxhash64(subtree_key), F.lit(self.counts.count() // _GRAMS_PER_LOT + 1)
        )
        buckets = (
            union_all([self.counts, ngrams.select("gram").distinct()])
            .withColumn("lot", bucket)
            .groupBy("lot")
        )
        base_trees = dict(zip(self.languages, self.trunks))
        order = self.order
        return buckets.applyInArrow(
            lambda rows: _compute_partition_costs(rows, base_trees, order),
            "gram bigint, price array<bigint>",
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model by counting every byte of every labelled text together with its ``order`` preceding bytes.

    Rows with a null language or no text are ignored. Duplicate rows are counted each time. Each language's truncated
    tree is collected to the driver, so more than ``max_languages`` distinct labels raise ``ValueError`` beforehand.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, got {order}")
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), to_utf8(text_col).alias("text")
    )
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if (num_languages := counts.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"{lang_col} names {num_languages} languages, but max_languages is {max_languages}"
        )

    base_order = min(order, _SHARED_CONTEXT_ORDER)
    truncated = counts.groupBy(
        "lang", F.col("gram").bitwiseAND(256 ** (base_order + 1) - 1).alias("gram")
    )
    by_language = dict(
        list(
            truncated.agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas()
            .groupby("lang")
        )
    )
    base_trees = [
        ContextTree(group["gram"].to_numpy(), group["count"].to_numpy(), base_order)
        for group in by_language.values()
    ]
    sizes = np.array([group["count"].sum() for group in by_language.values()])
    return LanguageModel(
        list(by_language),
        np.log2(sizes.sum() / sizes).tolist(),
        order,
        counts,
        base_trees,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``lang_pred``, the language that encodes its full text in the fewest bits.

    ``score`` is that language's posterior probability among the model's languages. ``bits_per_byte`` is high
    for text in a language the model does not know. Ties go to the language that sorts first.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model
    has no languages. Rows are scored independently, so null ids and duplicate rows are
    preserved. Run time is linear in text length. Empty input returns no rows.
    """
    doc_id = F.col(id_col).alias("doc_id")
    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "bits_per_byte": F.lit(None).cast("double"),
    }
    if not model.languages:
        return docs.select(doc_id).withColumns(defaults)

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text")
    total_bits = F.zip_with("bits", F.lit(model.prior_bits), operator.add).alias(
        "totals"
    )
    scored = with_columns_computed_once(
        code_lengths(docs.select(doc_id, text), model), total_bits
    )
    best_position = F.array_position("totals", F.array_min("totals")).cast("int")
    odds = eval_once(
        F.array_min("totals"),
        lambda min_bits: F.transform(
            "totals", lambda bits: F.pow(2.0, min_bits - bits)
        ),
    )
    prediction = {
        "lang_pred": F.element_at(F.lit(model.languages), best_position),
        "score": 1 / F.aggregate(odds, F.lit(0.0), operator.add),
        "bits_per_byte": F.element_at("bits", best_position) / F.col("n_bytes"),
    }
    has_text = F.col("n_bytes") > 0
    return scored.select(
        "doc_id",
        *[
            F.when(has_text, prediction[name]).otherwise(defaults[name]).alias(name)
            for name in prediction
        ],
    )


def code_lengths(
    docs: DataFrame, model: LanguageModel, max_sent_prices: int = 1_000_000
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` of its ``text`` and its code length in ``bits`` per language.

    Costs of the most frequent n-grams, at most ``max_sent_prices`` values, are broadcast as a lookup table.
    The remaining n-grams are counted per text and joined to their costs. The limit affects performance but
    not results, and the text itself is never shuffled.
    """
    lookup = (
        model.prices(
            _most_frequent_ngrams(model.counts, max_sent_prices // len(model.languages))
        )
        .toArrow()
        .sort_by("gram")
    )
    costs = (
        lookup["price"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    sum_costs = partial(
        _sum_known_ngram_costs,
        known=lookup["gram"].to_numpy(),
        prices=costs.T,
        order=model.order,
    )
    cost_struct = map_texts(
        "text",
        sum_costs,
        "paid array<bigint>, owed array<struct<gram: bigint, times: bigint>>",
        _CHUNK_BYTES,
    )
    doc_costs = docs.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).alias("n_bytes"),
        cost_struct.alias("bill"),
    )
    doc_costs = materialize(
        doc_costs.select(
            "doc_id", "n_bytes", "bill.*", F.monotonically_increasing_id().alias("row")
        )
    )

    misses = doc_costs.select("row", F.inline("owed"))
    sums = [
        F.sum(F.col("price")[lang_index] * F.col("times"))
        for lang_index in range(len(model.languages))
    ]
    miss_costs = (
        skew_aware_join(misses, materialize(model.prices(misses)), ["gram"])
        .groupBy("row")
        .agg(F.array(*sums).alias("rest"))
    )
    bits = F.transform(
        "paid",
        lambda cost, lang_index: (cost + F.zeroifnull(F.col("rest")[lang_index]))
        / _FIXED_POINT_SCALE,
    )
    # These sums grow with the corpus, so use a sort-merge join at every size and never broadcast them.
    return doc_costs.join(miss_costs.hint("merge"), "row", "left").select(
        "doc_id", "n_bytes", bits.alias("bits")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _CHUNK_BYTES
            ):
                for ngrams, _ in iter_ngram_blocks(texts.to_pylist(), order):
                    distinct, counts = pc.value_counts(ngrams).flatten()
                    yield pa.record_batch(
                        [pa.repeat(lang, len(counts)), distinct, counts],
                        ["lang", "gram", "count"],
                    )


def _most_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent n-grams, selected in whole tiers of floor(log2(count))."""
    tiered = counts.groupBy("gram").agg(F.floor(F.log2(F.sum("count"))).alias("tier"))
    tiers = sorted(tiered.groupBy("tier").count().collect(), reverse=True)
    selected_tiers = [
        tier
        for (tier, _), running_total in zip(
            tiers, accumulate(size for _, size in tiers)
        )
        if running_total <= limit
    ]
    return tiered.where(F.col("tier").isin(selected_tiers))


def _compute_partition_costs(
    rows: pa.Table, base_trees: dict[str, ContextTree], order: int
) -> pa.Table:
    """Compute the costs of the query n-grams (rows with a null ``lang``) using subtrees built from the other rows."""
    query_ngrams = rows["gram"].filter(rows["lang"].is_null()).to_numpy()
    bits = []
    for lang, base_tree in base_trees.items():
        lang_rows = rows.filter(pc.equal(rows["lang"], lang))
        tree = (
            ContextTree(
                lang_rows["gram"].to_numpy(),
                lang_rows["count"].to_numpy(),
                order,
                base_tree,
            )
            if len(lang_rows)
            else base_tree
        )
        bits.append(tree.code_lengths(query_ngrams))
    return pa.table(
        {
            "gram": query_ngrams,
            "price": _columns_to_list_array(
                np.rint(np.array(bits) * _FIXED_POINT_SCALE).astype(np.int64)
            ),
        }
    )


def _sum_known_ngram_costs(
    texts: pa.Array, known: np.ndarray, prices: np.ndarray, order: int
) -> pa.Array:
    """Sum each text's costs for the ``known`` n-grams and count its other n-grams. ``prices`` has one row per language."""
    known_costs = np.zeros((len(prices), len(texts)), np.int64)
    misses = [np.empty((3, 0), np.int64)]
    for ngrams, text_indices in iter_ngram_blocks(texts.to_pylist(), order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        positions = np.searchsorted(known, distinct)
        is_known = np.searchsorted(known, distinct, "right") > positions
        block_costs = np.zeros((len(prices), len(distinct)), np.int64)
        block_costs[:, is_known] = prices[:, positions[is_known]]

        text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        for lang_totals, lang_costs in zip(known_costs, block_costs):
            lang_totals[text_indices[text_starts]] += np.add.reduceat(
                lang_costs.take(codes), text_starts
            )
        is_miss = ~is_known.take(codes)
        pairs, counts = np.unique(
            text_indices[is_miss].astype(np.int64) << 32 | codes[is_miss],
            return_counts=True,
        )
        misses.append(np.stack([pairs >> 32, distinct[pairs & 0xFFFFFFFF], counts]))

    miss_text_indices, *miss_fields = np.concatenate(misses, axis=1)
    offsets = np.searchsorted(miss_text_indices, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    misses_by_text = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(miss_fields, ["gram", "times"])
    )
    return pa.StructArray.from_arrays(
        [_columns_to_list_array(known_costs), misses_by_text], ["paid", "owed"]
    )


def _columns_to_list_array(columns: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    offsets = np.arange(columns.shape[1] + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, columns.T.ravel())
