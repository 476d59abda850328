"""Utilities for tokenising text and running vectorised code on a text column in batches of a few megabytes."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column

SLICE_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_NORMALISATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
# Matches a character from a script written without spaces, or non-ASCII punctuation or whitespace.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)


def map_texts(
    kernel: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    text: ColumnOrName,
    return_type: str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It is called once per task with slices of texts and returns one value per text.

    Texts are never split or truncated. Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    See :func:`limit_text_batches` for memory usage.
    """

    def apply_per_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(
            text_slice
            for texts in batches
            for text_slice in slices(texts, pc.binary_length(texts))
        )
        # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter on its result and evaluate it twice.
    udf = F.arrow_udf(apply_per_slice, return_type).asNondeterministic()
    return udf(F.make_valid_utf8(text_or_empty(text)))


def limit_text_batches(spark: SparkSession) -> None:
    """Set an Arrow batch byte limit suited to text, unless one is already set. It persists for the session.

    An executor holds several off-heap copies of each batch, which total hundreds of megabytes with Spark's default.
    The reports and the pipeline call this; operators never modify the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(column(text), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def slices(
    values: pa.Array, sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values`` whose ``sizes``, excluding each slice's first, total under ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes.fill_null(0).to_numpy()) // limit)) + 1
    )
    for start, end in pairwise([0, *split_points, len(values)]):
        # Copy the slice, because some Arrow string kernels misread arrays with a non-zero buffer offset.
        yield pa.concat_arrays([values[start:end]])


def as_list(values: pa.Array) -> list:
    """Convert strings or bytes to a Python list. Ten times faster than ``to_pylist`` for many short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise each text into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters."""
    encoded = texts.cast(pa.binary()).to_pylist()
    normalised = b" ".join([b"", *encoded, b""]).translate(_NORMALISATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalised, np.uint8) != ord(" "))
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        normalised.translate(None, b" ")
    )
    list_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StringArray.from_buffers(len(starts), *buffers)
    )


def extract_normalised_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise each text into lowercase runs of letters and digits in any script. Each CJK character is one token."""
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
        )
    )
