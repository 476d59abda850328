"""Column functions for byte-level BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair re-encodes to the same two tokens in isolation.
Each byte prefix therefore has exactly one valid last token: the one compatible with the last token of the preceding
prefix. Storing that token for every prefix gives linear-time encoding. No entry depends on later bytes,
so the input can be truncated or extended without re-encoding from scratch.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.llm.texts import (
    SLICE_BYTES,
    map_texts,
    lengths_to_offsets,
    slices,
    text_or_empty,
)

# GPT-2 pre-tokenization pattern, which splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by non-whitespace always starts a piece, and the text on each side is split independently.
_WORD_START_PATTERN = r" \S"
# Leading bytes of whitespace characters in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_ID_BYTES = 4
_CACHED_TEXTS, _CACHED_CHARS = 2**20, 64
_PAIR_CACHE_SIZE = 2**18
_NO_TOKEN = 2**31 - 1


def settled_split_pattern() -> str:
    """Restrict ``SPLIT_PATTERN`` to the letters and digits in Arrow's Unicode version, which matches tiktoken's.

    ``regex`` tracks newer Unicode versions and would otherwise split differently around recently added characters.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    unsupported = {
        ord(char)
        for char in alnum_chars.filter(
            pc.invert(pc.utf8_is_alnum(alnum_chars))
        ).to_pylist()
    }
    if not unsupported:
        return SPLIT_PATTERN
    starts, ends = (
        sorted(code for code in unsupported if code + step not in unsupported)
        for step in (-1, 1)
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    # List common characters first in each class so they are not checked against every range.
    letters = rf"[a-zA-Z[\p{{L}}--[{ranges}]]]"
    digits = rf"[0-9[\p{{N}}--[{ranges}]]]"
    return "(?V1)" + SPLIT_PATTERN.replace(r"\p{L}", letters).replace(r"\p{N}", digits)


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer defined by a mapping from token bytes to ids. Adjacent pairs merge lowest id first, then leftmost.

    The column functions operate row by row on texts of any length, so extra columns, duplicate rows and empty tables
    need no special handling. There are no special tokens.
    """

    ranks: Mapping[bytes, int]
    pattern: str = field(default_factory=settled_split_pattern, init=False, repr=False)

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a ``.tiktoken`` file, which contains one base64-encoded token and its id per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an ``array<int>`` of token ids. Null or empty text yields an empty array."""
        return map_texts(
            lambda batches: map(_Encoder(self).encode_all, batches), text, "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _tokens_by_id(self.ranks)
            for batch in batches:
                for rows in slices(
                    batch, pc.list_value_length(batch), SLICE_BYTES // _ID_BYTES
                ):
                    yield _decode_ids(rows, tokens)

        return F.arrow_udf(decode_batches, "binary")(column(ids))

    def round_trip(self, text: ColumnOrName, packed: bool = False) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker per task, not two.

        If ``packed`` is true, the ids are returned as binary, packed as little-endian 32-bit integers.
        """

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _tokens_by_id(self.ranks)
            for rows in map(_Encoder(self).encode_all, batches):
                ids = (
                    pa.array(
                        [row.values.to_numpy().astype("<u4").tobytes() for row in rows]
                    )
                    if packed
                    else rows
                )
                yield pa.StructArray.from_arrays(
                    [ids, _decode_ids(rows, tokens)], ["ids", "decoded"]
                )

        return map_texts(
            round_trip_batches,
            text,
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>",
        )

    def edit(
        self, ids: ColumnOrName, start: Column, end: Column, replacement: ColumnOrName
    ) -> Column:
        """Replace code points ``[start, end)`` in the text encoded by ``ids`` and return the updated token ids.

        Only the words around the edit are re-encoded. Positions are 0-based and clamped to the text; null means the end
        of the text. Null ids or a null replacement are treated as empty. Ids that decode to invalid text raise an error.
        """

        def edit_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for rows, *edits in batches:
                id_arrays = (row.values.to_numpy() for row in rows)
                yield _unpack_ids(
                    map(
                        encoder.edit,
                        id_arrays,
                        *(values.to_pylist() for values in edits),
                    )
                )

        old_ids = F.coalesce(column(ids), F.array()).cast("array<int>")
        positions = [
            F.greatest(F.coalesce(position, F.lit(_NO_TOKEN)), F.lit(0))
            for position in (start, end)
        ]
        return F.arrow_udf(edit_batches, "array<int>")(
            old_ids, *positions, F.make_valid_utf8(text_or_empty(replacement))
        )

    def append(self, ids: ColumnOrName, text: ColumnOrName) -> Column:
        """Append ``text`` to the text encoded by ``ids``. The result is identical to encoding the concatenation."""
        return self.edit(ids, F.lit(None), F.lit(None), text)


class _Merge(NamedTuple):
    """One merge step within a token: its rank, and the token's first and last parts before it is applied."""

    rank: int
    first: bytes
    last: bytes


class PrefixTable:
    """Dynamic programming table that stores the last token of the encoding of each prefix of a byte buffer."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.spellings = dict(zip(ranks.values(), ranks))
        self.beginnings = {
            token[:end]: _NO_TOKEN for token in ranks for end in range(1, len(token))
        } | dict(ranks)
        self.fits, self.merges = lru_cache(_PAIR_CACHE_SIZE)(self._fits), cache(
            self._merges
        )
        self.data = b""
        # Indexed by prefix length: the last token, and the earliest start offset of a partial token match.
        self.last = [_NO_TOKEN]
        self.reach = array("i", [0])

    def truncate(self, length: int) -> None:
        """Truncate the buffer and table to the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1 :], self.reach[length + 1 :]

    def append(self, suffix: bytes) -> None:
        """Append bytes to the buffer and extend the table."""
        self.data += suffix
        data = self.data
        last = self.last
        min_start = self.reach[-1]
        prefixes = self.beginnings
        is_valid_pair = self.fits
        for end in range(len(last), len(data) + 1):
            while (token := prefixes.get(data[min_start:end])) is None:
                min_start += 1
            start = min_start
            while token == _NO_TOKEN or not is_valid_pair(last[start], token):
                start += 1
                token = prefixes.get(data[start:end], _NO_TOKEN)
            last.append(token)
            self.reach.append(min_start)

    def tokens(self) -> list[int]:
        """Return the token ids for the entire buffer."""
        ids, end = [], len(self.data)
        while end:
            ids.append(token := self.last[end])
            end -= len(self.spellings[token])
        return ids[::-1]

    def _fits(self, prev_token: int, token: int) -> bool:
        """Return whether merging produces ``token`` and no merge across its boundary with ``prev_token`` comes first."""
        if self.merges(token)[-1].first != self.spellings[token]:
            return False
        if prev_token == _NO_TOKEN:
            return True
        left_merges = iter(self.merges(prev_token))
        right_merges = iter(self.merges(token))
        left = next(left_merges)
        right = next(right_merges)
        while (
            cross_rank := self.ranks.get(left.last + right.first, _NO_TOKEN)
        ) >= left.rank or cross_rank > right.rank:
            if left.rank == right.rank == _NO_TOKEN:
                return True
            left, right = (
                (next(left_merges), right)
                if left.rank <= right.rank
                else (left, next(right_merges))
            )
        return False

    def _merges(self, token: int) -> list[_Merge]:
        """Return the merge steps for a token's bytes, followed by the terminal state with no merges remaining."""
        parts = [bytes([byte]) for byte in self.spellings[token]]
        merges = []
        while True:
            ranks = [
                self.ranks.get(left + right, _NO_TOKEN)
                for left, right in pairwise(parts)
            ]
            merges.append(
                _Merge(min_rank := min(ranks, default=_NO_TOKEN), parts[0], parts[-1])
            )
            if min_rank == _NO_TOKEN:
                return merges
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [self.spellings[min_rank]]


class _Encoder(dict):
    """Per-task encoder that maps any text to its packed token ids and caches the results for short texts."""

    def __init__(self, tokenizer: BytePairTokenizer) -> None:
        self.table = PrefixTable(tokenizer.ranks)
        self.split = regex.compile(tokenizer.pattern).findall

    def __missing__(self, text: str) -> bytes:
        pieces = self.split(text)
        packed = (
            self._piece(text.encode())
            if len(pieces) == 1
            else b"".join(map(self.__getitem__, pieces))
        )
        if len(self) >= _CACHED_TEXTS:
            self.clear()
        if len(text) <= _CACHED_CHARS:
            self[text] = packed
        return packed

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        words = _split_at_word_starts(texts)
        dict_array = words.flatten().dictionary_encode()
        # Encode in sorted order so each word reuses the table entries for the prefix it shares with the previous one.
        order = pc.sort_indices(dict_array.dictionary).to_numpy()
        encodings = pa.array(
            list(map(self.__getitem__, dict_array.dictionary.take(order).to_pylist())),
            pa.binary(),
        )
        packed = encodings.take(np.argsort(order)).take(dict_array.indices)
        return _unpack_ids(
            pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, packed), b""
            ).to_pylist()
        )

    def edit(self, ids: np.ndarray, start: int, end: int, replacement: str) -> bytes:
        tokens = [self.table.spellings[token_id] for token_id in ids.tolist()]
        text = b"".join(tokens).decode()
        token_starts = lengths_to_offsets(list(map(len, tokens)))
        end = max(start, end)
        prev_match = regex.search(
            _WORD_START_PATTERN, text, regex.REVERSE, endpos=start
        )
        next_match = regex.search(_WORD_START_PATTERN, text, pos=end)
        left = prev_match.start() if prev_match else 0
        right = next_match.start() if next_match else len(text)
        first, last = np.searchsorted(
            token_starts, [len(text[:boundary].encode()) for boundary in (left, right)]
        )
        return (
            ids[:first].tobytes()
            + self[text[left:start] + replacement + text[end:right]]
            + ids[last:].tobytes()
        )

    def _piece(self, data: bytes) -> bytes:
        table, common_prefix_len = self.table, 0
        if data in table.ranks:
            return array("i", [table.ranks[data]]).tobytes()
        for cached_byte, byte in zip(table.data, data):
            if cached_byte != byte:
                break
            common_prefix_len += 1
        table.truncate(common_prefix_len)
        table.append(data[common_prefix_len:])
        return array("i", table.tokens()).tobytes()


def _split_at_word_starts(texts: pa.Array) -> pa.ListArray:
    """Split each text into independently encodable chunks, at word starts that can be detected from two bytes."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        data[spaces + 1], np.frombuffer(_WHITESPACE_LEAD_BYTES, np.uint8)
    )
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[text_offsets - 1], is_boundary[text_offsets] = False, True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets), chunks
    )


def _unpack_ids(packed: Iterable[bytes]) -> pa.ListArray:
    rows = list(packed)
    ids = np.frombuffer(b"".join(rows), np.int32)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) // _ID_BYTES for row in rows]), ids
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = dict(zip(ranks.values(), ranks))
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_ids(rows: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = rows.flatten()
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), tokens.take(valid_ids), mask=rows.is_null()
        ),
        b"",
    )
