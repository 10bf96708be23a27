"""Tokenize full texts to token ids using a ``tokenizers`` tokenizer file."""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watchmill.llm.texts import chunks, null_to_empty

ID_BYTES = 4

_CHUNK_BYTES = 8 << 20
# Per-worker cache size limit. Workers cache the first words they see, which include the most frequent ones.
_CACHE_BYTES = 40 << 20
_WORDS_PER_TEXT = 64
# Use a rare digit as the separator, since digits never share a token with adjacent characters.
_SEPARATOR = "²"
_PLAIN_WORD_PATTERN = (
    r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<punctuation>[.,;:!?#$%&*]*)$"
)
_PROBE_TEXT = "The cat's 12 CATS,  Été\tit\n\nran . Then... -it- slept; why?! Fine: a# b$ c% d& e* end."


def tokenize_to_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str
) -> Column:
    """Return the text's token ids, without special tokens, as a binary column of little-endian uint32 values.

    The tokenizer file is read on the driver and broadcast to the executors. Null text yields no tokens.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    can_encode_by_word = _supports_encoding_by_word(_load_tokenizer(tokenizer_json))
    # Broadcast values persist in each Python worker, so all tasks on a worker share the same cache.
    broadcast_state = spark.sparkContext.broadcast((tokenizer_json, []))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has a single core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = (
            _load_tokenizer(broadcast_state.value[0]),
            broadcast_state.value[1],
        )
        for texts in batches:
            if can_encode_by_word:
                for chunk in chunks(texts, _CHUNK_BYTES):
                    yield _encode_by_word(tokenizer, chunk, cache)
                    _release_freed_memory()
            else:
                yield from (
                    pa.array(_encode(tokenizer, chunk.to_pylist()))
                    for chunk in chunks(texts)
                )
        del tokenizer
        _release_freed_memory()

    return encode(F.make_valid_utf8(null_to_empty(text)))


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``. A
    null or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate
    pieces, and an empty input yields no rows.
    """
    ids = F.concat(
        tokenize_to_ids(docs.sparkSession, text_col, tokenizer_file),
        F.lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    piece_bytes = max_tokens * ID_BYTES
    id_slices = F.expr(
        f"transform(sequence(1, length(ids), {piece_bytes}), first -> substring(ids, first, {piece_bytes}))"
    )
    encoded = docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
    pieces = encoded.select("doc_id", F.posexplode(id_slices).alias("piece", "ids"))
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {max_tokens} AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Allocators otherwise retain it (a third of worker memory), even when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_word_batch(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Encode individual words like ``_encode``, concatenating them in batches to amortize the per-text overhead."""
    (separator,) = _encode(tokenizer, [_SEPARATOR])
    for start in range(0, len(words), _WORDS_PER_TEXT):
        batch = words[start : start + _WORDS_PER_TEXT]
        parts = (
            _encode(tokenizer, [_SEPARATOR.join(batch)])[0].split(separator)
            if separator
            else []
        )
        yield from parts if len(parts) == len(batch) else _encode(tokenizer, batch)


def _supports_encoding_by_word(tokenizer: Tokenizer) -> bool:
    """Check on a probe text that the tokenizer ignores case and whitespace and splits words at punctuation."""
    return (
        _encode(tokenizer, [_PROBE_TEXT])
        == _encode_by_word(tokenizer, pa.array([_PROBE_TEXT]), []).to_pylist()
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.RecordBatch]
) -> pa.Array:
    """Tokenize only the normalized words missing from ``cache``, several times faster than encoding full texts."""

    def encode_words(words: pa.Array) -> pa.Array:
        normalized = pc.utf8_lower(
            pc.binary_join_element_wise(
                *pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten(), " "
            )
        )
        return _encode_via_distinct_words(
            pc.coalesce(normalized, words), partial(_encode_cached, tokenizer, cache)
        )

    return _encode_via_distinct_words(texts.cast(pa.string()), encode_words)


def _encode_via_distinct_words(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each text by concatenating the ids of its words, passing each distinct word to ``encode_fn`` once."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            words.offsets, encode_fn(dict_array.dictionary).take(dict_array.indices)
        ),
        b"",
    )


def _encode_cached(
    tokenizer: Tokenizer, cache: list[pa.RecordBatch], words: pa.Array
) -> pa.Array:
    cache_table = pa.Table.from_batches(
        cache, pa.schema({"word": pa.string(), "ids": pa.binary()})
    )
    word_indices = pc.index_in(cache_table["word"], words)
    hit_indices = word_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)

    new_words = words.take(miss_indices)
    new_ids = pa.array(
        _encode_word_batch(
            tokenizer, new_words.to_numpy(zero_copy_only=False).tolist()
        ),
        pa.binary(),
    )
    if cache_table.nbytes < _CACHE_BYTES:
        cache.append(pa.record_batch([new_words, new_ids], schema=cache_table.schema))
    ids = pa.concat_arrays(
        [*cache_table["ids"].filter(word_indices.is_valid()).chunks, new_ids]
    )
    return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
