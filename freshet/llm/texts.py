"""Utilities for processing text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from freshet.llm.arrays import bounds_of

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    An executor holds several copies of each batch, across the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into row slices, each exceeding ``target_bytes`` by at most one text."""
    end_offsets = bounds_of(pc.binary_length(texts).fill_null(0).to_numpy())[1:]
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def make_text_udf(
    return_type: str,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps texts to values of ``return_type``.

    Each task calls ``transform_factory`` once and applies the returned function to each slice of
    texts, with nulls replaced by empty strings.
    """

    def transform_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            chunks = (
                texts[row_slice].fill_null("")
                for row_slice in slice_by_bytes(texts, slice_bytes)
            )
            yield pa.concat_arrays([transform(chunk) for chunk in chunks])

    return arrow_udf(transform_texts, return_type)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Texts must not be null."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, np.diff(word_lists.offsets.to_numpy()).astype(np.int64)
    return words.filter(non_empty), np.diff(
        bounds_of(non_empty)[word_lists.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def unpack_arrays(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the NumPy arrays in a binary column into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
