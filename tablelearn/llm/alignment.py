"""Token alignment between two tokenizers, used for distillation between models with different vocabularies.

Side A is a byte-level BPE tokenizer and side B is a SentencePiece model. An A token and a B token that end at the same
byte offset form a *link*, and the tokens since the previous link form a *group*.

Tokenization dominates the cost, so documents are first grouped by full text and each distinct text is tokenized and
aligned once. Its links are weighted by its number of occurrences. Duplicates are combined map-side and the metrics are
joined back by checksum, so even a text that makes up a third of the corpus is shuffled only once per task.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.llm.bpe import SPLIT_PATTERN
from tablelearn.llm.texts import map_texts, lengths_to_offsets, slices, text_or_empty
from tablelearn.llm.vocabularies import BYTE_CHARACTERS, decode_ids
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, scratch_folder
from tablelearn.sources.outputs import Run

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_links bigint, groups string, links array<struct<pair: bigint, times: int>>"
# A pair of token ids is packed into one integer, with side B's id in the low bits.
_ID_BITS = 20
# Alignment uses about 100 bytes of memory per byte of text.
_SLICE_BYTES = 2**19
# tiktoken encodes side A several times faster, but its regex overflows on runs of a million spaces.
_FAST_PATH_MAX_CHARS = 500_000
# Delimiter after each id in the serialized groups: same side continues, side ends, group ends, or text ends.
_DELIMITERS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizerPair:
    """A serialized byte-level tokenizer from the ``tokenizers`` library and a serialized SentencePiece model."""

    byte_level: str = field(repr=False)
    pieces: bytes = field(repr=False)

    @classmethod
    def load(cls, bpe_path: str | Path, sentencepiece_path: str | Path) -> Self:
        """Load both tokenizer files. The BPE tokenizer must not normalize text and must assign ids in merge order."""
        config_json = Path(bpe_path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        merge_ids = [
            config["model"]["vocab"][left + right]
            for left, right in config["model"]["merges"]
        ]
        if (
            config["normalizer"]
            or not config["pre_tokenizer"].get("use_regex")
            or merge_ids != sorted(merge_ids)
        ):
            raise ValueError(
                f"{bpe_path} does not describe a plain byte-level BPE tokenizer."
            )
        return cls(config_json, Path(sentencepiece_path).read_bytes())

    def align(self, text: ColumnOrName) -> Column:
        """Align a text, returning a struct of ``n_a``, ``n_b``, ``n_links``, ``groups`` and per-pair ``links`` counts.

        Both tokenizers prepend a space and treat special tokens as plain text. Groups are serialized as token ids,
        for example ``a1,a2|b1;a3|b2,b3``. A text has no tokens if it is null or empty, or if either tokenizer fails
        to round-trip it exactly.
        """

        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            aligner = _Aligner(self)
            for texts in batches:
                yield from map(
                    aligner.align, slices(texts, pc.binary_length(texts), _SLICE_BYTES)
                )

        return map_texts(align_batches, text, _ALIGNMENT_SCHEMA)


class AlignmentResult(NamedTuple):
    """The result of aligning a corpus.

    Attributes:
        documents: Each input row's key, ``groups`` and ``METRIC_COLUMNS``: the number of tokens per side, groups, links
            and links whose pair is the most frequent for its B token, plus the sum of pair counts over all links.
        pairs: Each linked ``a_id`` and ``b_id`` with its corpus-wide ``count``. ``is_best`` flags the most frequent
            pair for each B token, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    key: str = "doc_id",
    text: str = "text",
    keep_groups: Callable[[Column], Column] = column,
) -> AlignmentResult:
    """Align every text without truncation and score each document's links against corpus-wide pair counts.

    Texts with no tokens get zero metrics and empty groups. Keys are passed through, so they may be null or duplicated.
    Duplicate rows are each counted and returned. Other columns are ignored, and empty input yields empty output.

    Args:
        keep_groups: Transform applied before storing the serialized groups, which are several times the text's size.
    """
    texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    checksum = F.unhex(F.sha2("text", 256)).alias("checksum")
    distinct_texts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    aligned = distinct_texts.select(
        checksum, "copies", tokenizers.align("text").alias("found")
    )
    aligned = aligned.select("checksum", "copies", "found.*").withColumn(
        "groups", keep_groups(F.col("groups"))
    )
    # The pairs have low cardinality, so Parquet stores them far more compactly than a checkpoint would.
    aligned = Run(docs.sparkSession, scratch_folder(docs.sparkSession)).table(
        "aligned_texts", aligned
    )

    counts = (
        aligned.select("copies", F.inline("links"))
        .groupBy("pair")
        .agg(F.expr("sum(times * copies) AS count"))
    )
    a_id = F.shiftright("pair", _ID_BITS).cast("int")
    b_id = (F.col("pair") % 2**_ID_BITS).cast("int")
    is_best = F.col("count") == F.max("count").over(Window.partitionBy(b_id))
    pairs = materialize(counts.withColumn("is_best", is_best))

    # Safe to broadcast: each pair is a token and one of its suffixes, so there is at most ~1 per vocabulary byte.
    totals = (
        aligned.select("checksum", F.inline("links"))
        .join(F.broadcast(pairs), "pair")
        .groupBy("checksum")
        .agg(
            F.expr("sum(if(is_best, times, 0)) AS n_best"),
            F.expr("sum(times * count) AS count_sum"),
        )
    )
    metrics = (
        aligned.drop("copies", "links")
        .join(totals, "checksum", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    joined = lookup_join(
        texts.select("id", checksum),
        metrics.withColumn("n_groups", F.col("n_links")),
        "checksum",
    )
    return AlignmentResult(
        joined.select(F.col("id").alias(key), *METRIC_COLUMNS, "groups"),
        pairs.select(a_id.alias("a_id"), b_id.alias("b_id"), "count", "is_best"),
    )


class _Aligner:
    """Per-task alignment state: both tokenizers and their id-to-bytes lookup tables."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._a = Tokenizer.from_str(tokenizers.byte_level)
        self._b = SentencePieceProcessor(model_proto=tokenizers.pieces)
        self._a.encode_special_tokens = True
        to_latin = str.maketrans(dict(zip(BYTE_CHARACTERS, range(256))))
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        self._bytes = (
            pa.array(
                [
                    token.translate(to_latin).encode("latin-1", "replace")
                    for token in tokens
                ]
            ),
            pa.array(
                [
                    self._piece_bytes(piece_id)
                    for piece_id in range(self._b.get_piece_size())
                ]
            ),
        )
        ranks = dict(
            zip(
                self._bytes[0].to_pylist(),
                range(self._a.get_vocab_size(with_added_tokens=False)),
            )
        )
        self._fast_a = Encoding(
            "side A", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        vocab_size = max(map(len, self._bytes))
        if vocab_size > 2**_ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**_ID_BITS:,} tokens.")
        self._written = pa.array(
            [
                f"{token_id}{delim}"
                for token_id in range(vocab_size)
                for delim in _DELIMITERS
            ]
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Align a batch as one sequence. Both sides decode to the same bytes, so every text ends with a link."""
        sides = self._tokens(texts)
        a, b = side_ids = [side.values.to_numpy().astype(np.int64) for side in sides]
        ends = [
            pc.binary_length(vocab).to_numpy()[ids].cumsum()
            for vocab, ids in zip(self._bytes, side_ids)
        ]
        last_a, last_b = (
            np.flatnonzero(np.isin(left, right, kind="table"))
            for left, right in (ends, ends[::-1])
        )
        offsets_a, offsets_b = (
            side.offsets.to_numpy().astype(np.int64) for side in sides
        )
        link_offsets = last_a.searchsorted(offsets_a)

        group_sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        ).ravel()
        is_b = np.tile([False, True], len(last_a)).repeat(group_sizes)
        string_indices = np.empty(len(is_b), np.int32)
        delimiter_indices = np.tile([1, 2], len(last_a))
        string_indices[~is_b], string_indices[is_b] = a * len(_DELIMITERS), b * len(
            _DELIMITERS
        )
        delimiter_indices[2 * link_offsets[link_offsets > 0] - 1] = 3
        string_indices[group_sizes.cumsum() - 1] += delimiter_indices
        groups = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets_a + offsets_b, self._written.take(string_indices)
            ),
            "",
        )

        text_idx = np.arange(len(texts)).repeat(np.diff(link_offsets))
        link_keys, counts = np.unique(
            (text_idx << _ID_BITS | a[last_a]) << _ID_BITS | b[last_b],
            return_counts=True,
        )
        text_idx, pair = np.divmod(link_keys, 4**_ID_BITS)
        links = pa.StructArray.from_arrays(
            [pair, counts.astype(np.int32)], ["pair", "times"]
        )
        links = pa.ListArray.from_arrays(
            text_idx.searchsorted(np.arange(len(texts) + 1)), links
        )
        fields = [
            np.diff(offsets_a),
            np.diff(offsets_b),
            np.diff(link_offsets),
            groups,
            links,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_a", "n_b", "n_links", "groups", "links"]
        )

    def _tokens(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token ids for both sides. Texts that fail to round-trip on either side get empty lists."""
        raw_texts = texts.to_pylist()
        prefixed_texts = [text and f" {text}" for text in raw_texts]
        encodings = map(self._encode_a, prefixed_texts), map(
            self._b.encode_as_numpy, raw_texts
        )
        sides = [
            pa.array([np.int32(ids) for ids in side], pa.list_(pa.int32()))
            for side in encodings
        ]
        expected = pa.array(prefixed_texts, pa.binary())
        valid = pc.and_(
            *(
                pc.equal(decode_ids(side, vocab, b""), expected)
                for side, vocab in zip(sides, self._bytes)
            )
        )
        sizes = (
            pc.list_value_length(side).to_numpy() * np.asarray(valid) for side in sides
        )
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(n), side.filter(valid).flatten()
            )
            for n, side in zip(sizes, sides)
        ]

    def _encode_a(self, text: str) -> np.ndarray | list[int]:
        if len(text) <= _FAST_PATH_MAX_CHARS:
            return self._fast_a.encode_to_numpy(text, disallowed_special=())
        return self._a.encode(text, add_special_tokens=False).ids

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
