"""Byte-pair encoding (BPE) with end-of-word suffixes and a precomputed lexicon of the corpus's frequent words.

Spark counts the words of the corpus and encodes each frequent word once. Those words and their ids are compiled into a
minimal transducer, which every machine fetches once and its workers memory-map. All other words are encoded on the
fly. The lexicon is only an optimisation: the ids match those of the ``tokenizers`` library regardless of its contents.
"""

import heapq
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.llm.texts import (
    SLICE_BYTES,
    as_list,
    map_texts,
    lengths_to_offsets,
    slices,
)
from tablelearn.llm.transducer import Transducer
from tablelearn.llm.vocabularies import (
    BYTE_CHARACTERS,
    concat_lists_by_group,
    pack_ids,
    decode_ids,
)
from tablelearn.runtime import materialize, scratch_folder, shuffle_partitions
from tablelearn.sources.filesystem import write_bytes

LEXICON_WORDS = 2**17
# Longer words are excluded from the lexicon and merged individually.
SHORT_WORD_BYTES = 64

# The tokenizer configuration that this module implements: NFC-normalised, lower-case words without whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "decoder": None,
}

# Text below the combining marks (U+0300) is already NFC, and all Unicode versions agree on its case and classes.
_NON_LATIN_PATTERN = r"[^\x00-\x{2FF}]"
# Prefixed to special tokens so that they cannot collide with words. This byte never occurs in UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
_BANDS_PER_DOUBLING = 16
_ID_BITS = 31


@dataclass(frozen=True)
class WordPairTokenizer:
    """A tokenizer's JSON definition and, if one has been compiled, the file name of its ``lexicon`` on the executors.

    The functions work row by row on texts of any length, so other columns, duplicate rows and empty tables have no
    effect. Merges of equal rank are applied left to right. A special token's string in a text is encoded as that token.
    """

    description: str = field(repr=False)
    lexicon: str | None = None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Read a file of the ``tokenizers`` library, which must be for lower-case words with marked ends."""
        description = Path(path).read_text(encoding="utf-8")
        config = json.loads(description)
        if (
            any(
                config[step] != expected
                for step, expected in _EXPECTED_PIPELINE.items()
            )
            or not config["model"]["end_of_word_suffix"]
        ):
            raise ValueError(
                f"{path} does not describe a BPE tokenizer for lower-case words with marked ends."
            )
        return cls(description)

    def word_counts(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return each distinct ``word``, as bytes, with its ``count``. Counts are pre-aggregated before the shuffle."""
        schema = "array<struct<word: binary, count: bigint>>"
        partial_counts = map_texts(
            lambda batches: map(_PreTokenizer(self).tally, batches), text, schema
        ).alias("tallies")
        return (
            docs.select(partial_counts)
            .select(F.inline("tallies"))
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )

    def with_lexicon(
        self, docs: DataFrame, text: str = "text", max_words: int = LEXICON_WORDS
    ) -> Self:
        """Return a copy with a lexicon of up to ``max_words`` of the most frequent words, valid for this session."""

        def merge_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_BpeMerger(self).merge_all, batches)

        spark = docs.sparkSession
        file_name = f"lexicon-{uuid.uuid4().hex}.bin"
        words = _most_frequent_words(
            self.word_counts(docs, text), max_words
        ).repartition(shuffle_partitions(spark), "word")
        entries = words.select(
            "word", F.arrow_udf(merge_all, "array<int>")("word")
        ).toArrow()
        transducer = Transducer.compile(dict(zip(*entries.to_pydict().values())))
        spark.sparkContext.addFile(
            write_bytes(
                spark, f"{scratch_folder(spark)}/{file_name}", transducer.to_bytes()
            )
        )
        return replace(self, lexicon=file_name)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text as an ``array<int>`` of token ids. A null, empty or blank text gives an empty array."""
        return map_texts(self._encoded, text, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to space-separated tokens, keeping suffixes. A null array, null id or unknown id gives null."""

        def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_token = self._spellings()
            for batch in batches:
                for id_lists in slices(
                    batch, pc.list_value_length(batch), SLICE_BYTES // 4
                ):
                    yield decode_ids(id_lists, id_to_token, " ")

        return F.arrow_udf(decode_all, "string")(column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a text's ``ids``, packed as little-endian 32-bit integers, and the text ``decoded`` from them."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_token = self._spellings()
            for id_lists in self._encoded(batches):
                fields = [pack_ids(id_lists), decode_ids(id_lists, id_to_token, " ")]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return map_texts(
            encode_and_decode, text, "struct<ids: binary, decoded: string>"
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        pre_tokenizer = _PreTokenizer(self)
        merger = _BpeMerger(self)
        lexicon = (
            Transducer.map_file(SparkFiles.get(self.lexicon))
            if self.lexicon
            else Transducer.compile({})
        )
        for texts in batches:
            word_indices, distinct_words = pre_tokenizer.split(texts)
            ids = _fill_null_lists(
                lexicon.look_up(distinct_words), distinct_words, merger.merge_all
            )
            yield concat_lists_by_group(word_indices, ids.take(word_indices.values))

    def _spellings(self) -> pa.Array:
        config = json.loads(self.description)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            added["id"]: added["content"] for added in config["added_tokens"]
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )


class _PreTokenizer:
    """Splits texts into normalised words and special tokens. No word spans whitespace, so it splits on that first."""

    def __init__(self, tokenizer: WordPairTokenizer) -> None:
        special_tokens = [
            added["content"]
            for added in json.loads(tokenizer.description)["added_tokens"]
        ]
        self._special = regex.compile(
            r"(\L<tokens>)" if special_tokens else r"(?!)",
            tokens=special_tokens,
            ignore_unused=True,
        )
        self._not_plain = "|".join(
            [_NON_LATIN_PATTERN, *(rf"\Q{token}\E" for token in special_tokens)]
        )
        self._normalise = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        self._cut = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        ).pre_tokenize_str

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Split texts into dictionary-encoded words, returning each text's word indices and the distinct words."""
        chunks = pc.ascii_split_whitespace(texts)
        encoded_chunks = chunks.values.dictionary_encode()
        word_lists = _fill_null_lists(
            self._plain_words(encoded_chunks.dictionary),
            encoded_chunks.dictionary,
            self._other_words,
        )
        encoded_words = word_lists.values.dictionary_encode()
        words_per_chunk = pa.ListArray.from_arrays(
            word_lists.offsets, encoded_words.indices
        ).take(encoded_chunks.indices)
        return concat_lists_by_group(chunks, words_per_chunk), encoded_words.dictionary

    def tally(self, texts: pa.Array) -> pa.ListArray:
        """Count words across the batch. The first row holds all the counts, and the other rows are empty."""
        word_indices, distinct_words = self.split(texts)
        counts = np.bincount(word_indices.values, minlength=len(distinct_words))
        offsets = np.minimum(np.arange(len(texts) + 1), 1) * len(distinct_words)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([distinct_words, counts], ["word", "count"]),
        )

    def _plain_words(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into words in one regex pass. Chunks with non-Latin characters or special tokens get null."""
        needs_fallback = pc.match_substring_regex(chunks, self._not_plain)
        lines = "\n".join(["", *as_list(pc.if_else(needs_fallback, "", chunks)), ""])
        matches = pa.array(
            regex.findall(rf"\n|{WORD_PATTERN}", lines.lower()), pa.binary()
        )
        newline_idx = np.flatnonzero(is_newline := pc.equal(matches, b"\n"))
        words = matches.filter(pc.invert(is_newline))
        return pa.ListArray.from_arrays(
            newline_idx - np.arange(len(newline_idx)), words, mask=needs_fallback
        )

    def _other_words(self, chunks: pa.Array) -> pa.ListArray:
        def split_chunk(chunk: str) -> Iterator[bytes]:
            for i, part in enumerate(self._special.split(chunk)):
                if i % 2:
                    yield _SPECIAL_TOKEN_MARKER + part.encode()
                else:
                    yield from (
                        word.encode() for word, _ in self._cut(self._normalise(part))
                    )

        return pa.array(
            [list(split_chunk(chunk)) for chunk in as_list(chunks)],
            pa.list_(pa.binary()),
        )


class _BpeMerger:
    """Applies a tokenizer's BPE merges to individual words in rank order."""

    def __init__(self, tokenizer: WordPairTokenizer) -> None:
        config = json.loads(tokenizer.description)
        vocab, merges, suffix = (
            config["model"][name] for name in ("vocab", "merges", "end_of_word_suffix")
        )
        self._specials = {
            _SPECIAL_TOKEN_MARKER + added["content"].encode(): added["id"]
            for added in config["added_tokens"]
        }
        self._inner, self._last = (
            [vocab[character + end] for character in BYTE_CHARACTERS]
            for end in ("", suffix)
        )
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocab[left + right] for left, right in merges]
        self._pairs = pd.Index(
            [left << _ID_BITS | right for left, right in self._ranks]
        )
        self._pair_ranks = np.array([*self._ranks.values(), len(merges)])

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        def merge_individually(remaining_words: pa.Array) -> pa.ListArray:
            return pa.array(
                map(self._merge, as_list(remaining_words)), pa.list_(pa.int32())
            )

        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(words), SHORT_WORD_BYTES),
            pc.starts_with(words, _SPECIAL_TOKEN_MARKER),
        )
        return _fill_null_lists(
            self._merge_together(pc.if_else(needs_fallback, b"", words)),
            words,
            merge_individually,
        )

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Run vectorised BPE, applying each word's leftmost lowest-rank merge per iteration. Empty words get null."""
        data = np.frombuffer(b"".join(as_list(words)), np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        merged_ids = np.array(self._results)
        no_merge_rank = len(self._results)
        tokens = np.array(self._inner)[data]
        ends = offsets[1:][lengths > 0] - 1
        tokens[ends] = np.array(self._last)[data[ends]]
        active = np.arange(len(data))
        sizes = lengths[lengths > 0]
        ranks = self._ranks_of(tokens, np.roll(tokens, -1))
        while len(sizes):
            starts = lengths_to_offsets(sizes)
            ranks[starts[1:] - 1] = no_merge_rank
            min_ranks, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts[:-1]),
                2**32,
            )
            can_merge = min_ranks < no_merge_rank
            pos = pos[can_merge]
            keep_mask = can_merge.repeat(sizes)
            sizes = sizes[can_merge] - 1
            tokens[active[pos]], tokens[active[pos + 1]], keep_mask[pos + 1] = (
                merged_ids[min_ranks[can_merge]],
                -1,
                False,
            )
            for left, right in ((pos - 1, pos), (pos, (pos + 2) % len(active))):
                ranks[left] = self._ranks_of(
                    tokens[active[left]], tokens[active[right]]
                )
            active = active[keep_mask]
            ranks = ranks[keep_mask]
        left = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            left.searchsorted(offsets),
            np.int32(tokens[left]),
            mask=pa.array(lengths == 0),
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << _ID_BITS | right)]

    def _merge(self, word: bytes) -> list[int]:
        """Encode one word in O(n log n), using a linked list of tokens and a heap of candidate merges."""
        if word in self._specials:
            return [self._specials[word]]
        tokens = [
            None,
            *[self._inner[byte] for byte in word[:-1]],
            self._last[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        get_rank = self._ranks.get
        heap = sorted(
            [
                (rank, pos)
                for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
                if rank is not None
            ]
        )
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_rank((tokens[left], tokens[right])) != rank:
                continue
            tokens[left], tokens[right] = self._results[rank], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_rank((tokens[pos], tokens[next_pos[pos]]))) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


def _fill_null_lists(
    lists: pa.ListArray, keys: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace the null entries of ``lists`` by calling ``compute`` on the corresponding keys."""
    null_idx = np.flatnonzero(lists.is_null())
    take_idx = np.arange(len(keys))
    take_idx[null_idx] = len(keys) + np.arange(len(null_idx))
    return pa.concat_arrays([lists, compute(keys.take(null_idx))]).take(take_idx)


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short, repeated words, using a count histogram to avoid a sort."""
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING).alias("band")
    is_eligible = (F.col("count") > 1) & (F.octet_length("word") <= SHORT_WORD_BYTES)
    banded_words = materialize(counts.filter(is_eligible).select("word", band))
    histogram = sorted(banded_words.groupBy("band").count().collect(), reverse=True)
    top_bands = [
        row.band
        for row, total in zip(histogram, accumulate(row["count"] for row in histogram))
        if total <= limit
    ]
    return banded_words.filter(
        F.col("band") >= top_bands[-1] if top_bands else F.lit(False)
    )
