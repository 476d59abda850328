"""Shared helpers for operators that use public tokenizer files: file lookup, token strings and token id lists."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelearn.llm.texts import lengths_to_offsets

# A byte-level vocabulary maps these bytes to the same code point, and the others to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARACTERS = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def concat_lists_by_group(
    groups: pa.ListArray, member_lists: pa.ListArray
) -> pa.ListArray:
    """Concatenate the lists of each group's members. ``member_lists`` has one list per member."""
    return pa.ListArray.from_arrays(
        member_lists.offsets.take(groups.offsets), member_lists.values
    )


def decode_ids(
    id_lists: pa.ListArray, id_to_token: pa.Array, separator: str | bytes
) -> pa.Array:
    """Map each row's ids to tokens and join them. Returns null for a null row or one with a null or unknown id."""
    ids = id_lists.flatten()
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(id_to_token))), ids, None
    )
    token_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        id_to_token.take(valid_ids),
        mask=id_lists.is_null(),
    )
    return pc.binary_join(token_lists, separator)


def pack_ids(id_lists: pa.ListArray) -> pa.Array:
    """Pack each row's ids into a binary value of little-endian 32-bit integers."""
    data = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_numpy() * np.int32(data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
