"""Word and whitespace patterns, and helpers for passing text to Python UDFs in bounded-size chunks."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The same six whitespace characters that ``bytes.split`` splits on.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CHUNK_BYTES = 1 << 20
_SEGMENT = re.compile(rb"(?s).{1,%d}\S*" % _CHUNK_BYTES)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Cast the text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the chunk size, unless the session already has a batch size configured.

    By default a batch of texts takes tens of megabytes, with several copies held outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, _CHUNK_BYTES)


def chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes`` each. Texts are never split, so a long text produces a larger slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts.tolist(), len(texts)]))


def split_into_segments(text: bytes) -> Iterator[bytes]:
    """Split the text at word boundaries into roughly chunk-sized segments. Only very long texts yield several."""
    return (match[0] for match in _SEGMENT.finditer(text))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of valid UTF-8 bytes, returning a column of ``return_type``.

    Chunking makes the working memory of ``func`` scale with the chunk size rather than the Arrow batch size.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, chunk_bytes)])

    return apply_in_chunks(to_utf8(F.make_valid_utf8(null_to_empty(text))))
