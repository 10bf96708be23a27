"""Mix sources to target weights in blocks of a fixed word count, using only DataFrame functions.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks to take from each source. A source's draws are numbered, a pseudorandom permutation maps each
number to a block index, and the blocks are joined on that index. Only ids and word offsets are
shuffled; ``materialize_mix`` fetches the texts afterwards.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmill.functions.columns import eval_once
from watchmill.llm.offsets import add_shuffled_offsets
from watchmill.llm.texts import WHITE_SPACE, WORD, null_to_empty
from watchmill.sources.scratch import materialize

_SHUFFLE_ROUNDS = 48
# Bucket size that turns the range join between slots and sources into an equi-join.
_TICKETS_PER_BUNDLE = 256


class CorpusMix(NamedTuple):
    """The parts of a corpus selected for a mix. The ``document`` key distinguishes documents that share an id.

    ``documents``: ``document``, ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the source's ``target``.

    ``spans``: ranges of ``length`` words from ``start`` in a ``document``, sampled in an ``epoch`` of its
    ``source`` and placed at ``offset`` in block ``slot`` of ``shard``. All indices are zero-based.
    """

    documents: DataFrame
    spans: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        word_counts = self.spans.groupBy("document").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(word_counts, "document", "left")
            .fillna(0, "taken")
            .drop("document")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 16_384,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> CorpusMix:
    """Allocate ``budget`` times the corpus word count across sources, by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Targets are met to the exact word, so a source's last block in an epoch, or in the mix, may be partial.
    The result is deterministic for the same rows and ``seed``.

    Null sources and ids are treated as regular values, and sources without a weight are not sampled.
    Null and empty texts have size 0. Long texts span multiple blocks. Rows are deduplicated by id,
    source and text. Empty input returns an empty mix.
    """
    if budget < 0 or min(max_epochs, block_words, blocks_per_shard) < 1:
        raise ValueError(
            "budget must not be negative; max_epochs, block_words and blocks_per_shard must be positive"
        )
    size = (
        F.regexp_count(null_to_empty(text_col), F.lit(WORD))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select(
            _document_key(id_col, text_col, source_col),
            _null_safe_source_key(source_col),
            size,
        ).distinct()
    )
    sources = _add_quotas(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs), block_words
    )

    draws = _assign_blocks_to_slots(
        _count_blocks_per_shard(sources, blocks_per_shard, seed),
        sources,
        block_words,
        seed,
    )
    length = F.least("length", F.col("words") - F.col("offset")).alias("length")
    key_cols = ["document", "document.doc_id", "origin.source"]
    spans = draws.join(
        _split_into_blocks(doc_sizes, block_words, seed), ["origin", "block"]
    ).filter("offset < words")
    return CorpusMix(
        doc_sizes.join(sources, "origin").select(
            *key_cols, "size", "source_size", "target"
        ),
        spans.select("shard", "slot", "offset", "epoch", *key_cols, "start", length),
    )


def materialize_mix(
    docs: DataFrame,
    mix: CorpusMix,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mix as rows of ``docs``, one per document and epoch that samples it, keeping the original ids.

    A source's last epoch samples only some blocks. A partially sampled document keeps only the sampled
    word ranges as its text, with a blank line marking each gap. Other texts are unchanged.
    Rows are deduplicated by id, source and text, and null or empty texts are never sampled.
    """
    word_ranges = F.array_sort(F.collect_list(F.struct("start", "length"))).alias(
        "stretches"
    )
    doc_epochs = mix.spans.groupBy("document", "epoch").agg(
        word_ranges, F.sum("length").alias("taken")
    )
    doc_epochs = doc_epochs.join(mix.documents.select("document", "size"), "document")
    # Match the materialized key's exact type, including nullability, so the join reuses the deduplication shuffle.
    doc_key = _document_key(id_col, text_col, source_col).cast(
        doc_epochs.schema["document"].dataType
    )
    unique_docs = docs.select(
        doc_key.alias("document"), F.struct("*").alias("row")
    ).dropDuplicates(["document"])

    full_text = F.col("row")[text_col]
    text = F.when(F.col("taken") == F.col("size"), full_text).otherwise(
        _extract_word_ranges(full_text, F.col("stretches"))
    )
    columns = [
        (text if name == text_col else F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return unique_docs.join(doc_epochs, "document").select(*columns)


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``count`` - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any ``count``. Each
    round pairs the indices by reflection, and one hash bit per pair decides whether they swap.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), count) - position, count)
        return F.when(
            F.xxhash64(key, round_index, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("bigint"), swap_or_not
    )


def _document_key(id_col: str, text_col: str, source_col: str) -> Column:
    content_hash = F.xxhash64(source_col, F.isnull(source_col), text_col)
    return F.struct(F.col(id_col).alias("doc_id"), content_hash.alias("content")).alias(
        "document"
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return the ``source_size`` and ``target`` word count of each ``origin``.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    """
    source_weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "origin",
                "source_size",
                F.least(cap, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _add_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the ``quota`` in whole words, the ``blocks`` per epoch, and the ``draws`` needed to meet the quota."""
    last_epoch_blocks = f"(quota % source_size + {block_words - 1}) div {block_words}"
    return (
        targets.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "draws",
            F.expr(
                f"if(quota = 0, 0, (quota div source_size) * blocks + {last_epoch_blocks})"
            ),
        )
    )


def _count_blocks_per_shard(
    sources: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return the ``count`` of blocks that each ``shard`` requests from each ``origin``.

    Each source owns a range of ``ticket`` numbers, one per draw, and every slot samples a ticket
    uniformly, so a shard's counts are multinomial. Sampling variance leaves about sqrt(n / (2 * pi)) of
    a source's n draws unassigned, and enough overflow shards are appended to request those.
    """
    totals = sources.selectExpr(
        "sum(draws)", f"ceil(sum(sqrt(draws / 2 / pi())) / {blocks_per_shard})"
    ).first()
    total_draws = totals[0] or 0
    num_overflow_shards = totals[1] or 1
    source_ranges = add_shuffled_offsets(
        sources.filter("draws > 0"), [], F.col("draws"), ["origin"], "first"
    )
    buckets = f"sequence(first div {_TICKETS_PER_BUNDLE}, (first + draws - 1) div {_TICKETS_PER_BUNDLE})"
    # Force a sort-merge join: the buckets grow with the corpus, which Spark's size estimate for explode misses.
    source_ranges = source_ranges.selectExpr(
        "origin", "first", "draws", f"explode({buckets}) AS bundle"
    ).hint("merge")

    slots = sources.sparkSession.range(total_draws).selectExpr(
        f"id div {blocks_per_shard} AS shard",
        f"pmod(xxhash64(id, {seed}), {max(total_draws, 1)}) AS ticket",
    )
    joined = slots.withColumn(
        "bundle", F.expr(f"ticket div {_TICKETS_PER_BUNDLE}")
    ).join(source_ranges, "bundle")
    counts = (
        joined.filter("ticket >= first AND ticket < first + draws")
        .groupBy("shard", "origin")
        .count()
    )
    overflow_shard = F.pmod(
        F.xxhash64("origin", F.lit(seed)), F.lit(num_overflow_shards)
    ) + math.ceil(total_draws / blocks_per_shard)
    return counts.unionByName(
        sources.select(
            overflow_shard.alias("shard"), "origin", F.col("draws").alias("count")
        )
    )


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` an ``origin``, ``epoch``, ``block`` and number of leading ``words``."""
    # Each window partition holds only one row per shard.
    running_count = F.sum("count").over(Window.partitionBy("origin").orderBy("shard"))
    draw_ranges = (
        counts.withColumn("first", running_count - F.col("count"))
        .join(sources, "origin")
        .filter("first < draws")
    )
    draws = draw_ranges.repartition("shard").withColumn(
        "draw", F.expr("explode(sequence(first, least(first + count, draws) - 1))")
    )
    draws = draws.withColumns(
        {"epoch": F.expr("draw div blocks"), "place": F.expr("draw % blocks")}
    )

    # Keep the partial block last in its epoch, so that an incomplete epoch only draws full blocks.
    full_blocks = F.expr(f"source_size div {block_words}")
    index = F.col("place")
    permuted = eval_once(
        F.xxhash64("origin", "epoch", F.lit(seed)),
        lambda key: permute_index(index, full_blocks, key),
    )
    block = F.when(index < full_blocks, permuted).otherwise(index)
    num_words = F.expr(
        f"least({block_words}, least(source_size, quota - epoch * source_size) - place * {block_words})"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("origin", "draw", F.lit(seed)), "origin", "draw"
    )
    slot = F.row_number().over(shard_window) - 1
    return materialize(
        draws.select(
            "shard",
            slot.alias("slot"),
            "origin",
            "epoch",
            block.alias("block"),
            num_words.alias("words"),
        )
    )


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each ``origin`` into blocks, returning one row per ``block`` and ``document`` it overlaps.

    Each row places ``length`` words from ``start`` in the document at ``offset`` in the block.
    """
    doc_offsets = add_shuffled_offsets(
        doc_sizes.filter("size > 0"),
        ["origin"],
        F.col("size"),
        ["document"],
        "first",
        seed,
    )
    blocks = F.expr(
        f"explode(sequence(first div {block_words}, (first + size - 1) div {block_words}))"
    )
    relative_start = F.col("first") - F.col("block") * block_words
    offset = F.greatest(relative_start, F.lit(0))
    start = F.greatest(-relative_start, F.lit(0))
    length = F.least(F.col("size") - start, block_words - offset)
    return doc_offsets.withColumn("block", blocks).select(
        "origin",
        "block",
        offset.alias("offset"),
        "document",
        start.alias("start"),
        length.alias("length"),
    )


def _extract_word_ranges(text: Column, word_ranges: Column) -> Column:
    """Concatenate the words in the sorted ``word_ranges``, keeping each word's trailing whitespace."""

    def join_ranges(words: Column) -> Column:
        def extract_range(word_range: Column, index: Column) -> Column:
            previous = F.get(word_ranges, index - 1)
            separator = F.when(
                previous["start"] + previous["length"] < word_range["start"], "\n\n"
            ).otherwise("")
            selected_words = F.slice(
                words,
                word_range["start"].cast("int") + 1,
                word_range["length"].cast("int"),
            )
            return F.concat(separator, F.array_join(selected_words, ""))

        return F.array_join(F.transform(word_ranges, extract_range), "")

    return eval_once(
        F.regexp_extract_all(text, F.lit(f"{WORD}[{WHITE_SPACE}]*"), 0), join_ranges
    )
