"""Compression-based toxicity scoring: text is toxic if it compresses better with a dictionary trained on toxic text.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a document is compressed
with both, and is flagged as toxic if the first saves enough bytes over the second. A document is toxic if some span
has a high enough share of toxic windows. The dictionaries are trained on a bounded sample, but both thresholds are
calibrated on all labelled documents, each scored with dictionaries that were not trained on it.

Even a toxic document is mostly ordinary words, whose compressed lengths vary by more than the saving on a toxic word.
A window is therefore a single word, the toxic dictionary is trained on the discriminative words of the toxic examples,
and the ordinary dictionary on the words of the ordinary examples that could be confused with them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, is_in
from tablelearn.llm.texts import map_texts, extract_normalised_words, text_or_empty
from tablelearn.runtime import materialize, materialize_with_stats

# A document is scored by its most toxic span of any length, so surrounding text cannot dilute a toxic passage. Each
# span is smoothed with this many non-toxic words, so that a single word cannot dominate the score.
PRIOR_WORDS = 200

# A word is discriminative if it, or its prefix, is over _MIN_RATE_RATIO times as frequent in toxic text, and the log
# likelihood ratio against equal frequencies is at least _MIN_EVIDENCE.
_STEM_CHARS = range(4, 9)
_MIN_RATE_RATIO = 10
_MIN_EVIDENCE = 10

# A one-byte saving can be noise from the encoding of a match offset, and a short word cannot save five bytes.
SAVING_THRESHOLDS = (2, 3, 4)
SHARE_THRESHOLDS = np.geomspace(0.5 / PRIOR_WORDS, 0.5, 100).tolist()
_STEEPNESS = 6
_WORD_CACHE_SIZE = 2**18
# With a 6-byte minimum match, the boundary markers let four letters match at either end of a word, but not inside it.
_MIN_MATCH = 6
_WINDOW_TEMPLATE = b"<<%b>>"
# Without compressible padding, zstandard stores a short input uncompressed.
_PADDING = b"\x01" * 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for the dictionaries and their training sample, which is selected by hashing the ids.

    Attributes:
        max_examples: Maximum number of documents per class.
        max_sample_bytes: Maximum bytes of text per class. Examples that do not fit are skipped, not truncated.
        dictionary_bytes: Maximum size of each dictionary.
    """

    max_examples: int = 4000
    max_sample_bytes: int = 8 * 2**20
    dictionary_bytes: int = 128 * 2**10


class CompressionDictionaries(NamedTuple):
    """The raw content of the toxic and ordinary dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    def saving(self) -> Callable[[bytes], int]:
        """Return a function that computes the bytes saved on a word by the toxic dictionary over the ordinary one."""
        toxic_saving = _make_saving_fn(self.toxic)
        ordinary_saving = _make_saving_fn(self.ordinary)

        @lru_cache(_WORD_CACHE_SIZE)
        def compute_net_saving(word: bytes) -> int:
            return (
                gain - ordinary_saving(word) if (gain := toxic_saving(word)) > 0 else 0
            )

        return compute_net_saving


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the byte saving that flags a window, and the share of flagged windows that flags a text."""

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    min_saving: int = 1
    min_share: float = 1.0

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 is the decision threshold.

        Null and empty texts score 0. Long texts are not truncated, and identical texts get the same score.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            saving_fn = self.dictionaries.saving()
            for texts in batches:
                words = extract_normalised_words(texts)
                shares = _max_toxic_shares(
                    _compute_window_savings(words, saving_fn) >= self.min_saving, words
                )
                yield pa.array(_toxicity_score(shares, self.min_share))

        return map_texts(score_batches, text, "double")

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that score below 0.5, with all their columns. A row's score depends only on its text."""
        return docs.filter(self.score(text) < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as toxic (1) or ordinary (0).

    Rows with a null key or label are ignored. A key with conflicting labels is treated as toxic, and only one text is
    used per integer key. Other columns are ignored. Without examples of both classes, as with empty tables, the model
    scores every text 0.
    """
    docs = docs.select(column(key).alias("id"), column(text).alias("text"))
    valid_labels = labels.select(
        column(key).alias("id"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    deduped_labels = materialize_with_stats(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    ids, texts, is_toxic = _sample(docs, deduped_labels.rows, settings)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    words = extract_normalised_words(texts)
    dictionaries = _train_dictionaries(words, is_toxic, settings.dictionary_bytes)
    # Unlike the misclassification count, the squared error of the scores favours thresholds with a wide margin.
    errors = _cross_validate_thresholds(words, is_toxic, settings.dictionary_bytes)
    errors += threshold_errors(
        dictionaries,
        docs,
        deduped_labels.rows.filter(~is_in("id", ids)),
        deduped_labels.small,
    )
    saving_idx, share_idx = np.unravel_index(errors.argmin(), errors.shape)
    return ToxicityModel(
        dictionaries, SAVING_THRESHOLDS[saving_idx], SHARE_THRESHOLDS[share_idx]
    )


def threshold_errors(
    dictionaries: CompressionDictionaries,
    docs: DataFrame,
    labels: DataFrame,
    broadcast_labels: bool,
) -> np.ndarray:
    """Sum the squared score errors of labelled documents over the ``SAVING_THRESHOLDS`` x ``SHARE_THRESHOLDS`` grid.

    Args:
        docs: ``id`` and ``text``. The texts are never shuffled, only three numbers per document.
        labels: One row per ``id``, with a boolean ``toxic`` column.
        broadcast_labels: Whether ``labels`` is small enough to broadcast, which avoids scoring unlabelled documents.
    """

    def compute_shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        saving_fn = dictionaries.saving()
        for texts in batches:
            yield pa.array(
                _shares_by_saving(
                    extract_normalised_words(texts), saving_fn
                ).T.tolist(),
                pa.list_(pa.float64()),
            )

    if broadcast_labels:
        docs = docs.join(F.broadcast(labels), "id", "left_semi")
    scored = docs.select(
        "id", map_texts(compute_shares, "text", "array<double>").alias("shares")
    )
    labelled = (
        scored.groupBy("id").agg(F.max("shares").alias("shares")).join(labels, "id")
    )
    grid = labelled.select("toxic", F.posexplode("shares").alias("saving", "share"))
    # Many documents have the same share, so evaluate the thresholds on the distinct values only.
    grid = grid.groupBy("toxic", "saving", "share").agg(
        F.count("*").cast("decimal(15)").alias("documents")
    )
    grid = grid.select(
        "*", F.posexplode(F.lit(np.array(SHARE_THRESHOLDS))).alias("step", "cut")
    )
    # Cast to decimal so that the sum does not depend on the aggregation order.
    error = (
        (_toxicity_score(F.col("share"), F.col("cut")) - F.col("toxic").cast("int"))
        ** 2
    ).cast("decimal(18, 12)")
    errors = np.zeros((len(SAVING_THRESHOLDS), len(SHARE_THRESHOLDS)))
    for saving_idx, share_idx, total in (
        grid.groupBy("saving", "step").agg(F.sum(error * F.col("documents"))).collect()
    ):
        errors[saving_idx, share_idx] = total
    return errors


def _cross_validate_thresholds(
    words: pa.ListArray, is_toxic: np.ndarray, dictionary_bytes: int
) -> np.ndarray:
    """Compute :func:`threshold_errors` for the training sample using two-fold cross-validation."""
    shares = np.zeros((len(SAVING_THRESHOLDS), len(is_toxic)))
    is_odd = np.arange(len(is_toxic)) % 2 == 1
    for train_mask in (is_odd, ~is_odd):
        saving_fn = _train_dictionaries(
            words.filter(train_mask), is_toxic[train_mask], dictionary_bytes
        ).saving()
        shares[:, ~train_mask] = _shares_by_saving(words.filter(~train_mask), saving_fn)
    return np.column_stack(
        [
            ((_toxicity_score(shares, threshold) - is_toxic) ** 2).sum(axis=1)
            for threshold in SHARE_THRESHOLDS
        ]
    )


def _sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[list[int], pa.Array, np.ndarray]:
    """Draw a stratified sample and return its ids, texts and toxicity labels, ordered by class."""
    class_counts = dict(sorted(labels.groupBy("toxic").count().collect()))
    hash_fraction = F.xxhash64("id") / 2.0**64 + 0.5
    sampled = {}
    for is_toxic, total in class_counts.items():
        # Prefilter by hash before ranking, so the tasks together return not many more rows than are needed.
        candidates = labels.filter(
            (F.col("toxic") == is_toxic)
            & (hash_fraction <= (2 * settings.max_examples + 100) / total)
        )
        sampled |= dict(
            candidates.orderBy(hash_fraction, "id").take(settings.max_examples)
        )

    docs_by_id = docs.filter(is_in("id", sampled)).groupBy("id")
    examples = materialize(
        docs_by_id.agg(F.max(F.make_valid_utf8(text_or_empty("text"))).alias("text"))
    )
    sizes = dict(examples.select("id", F.octet_length("text")).collect())
    remaining_bytes = dict.fromkeys(class_counts, settings.max_sample_bytes)
    selected = {}
    for doc_id, is_toxic in sampled.items():
        if doc_id in sizes and sizes[doc_id] <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= sizes[doc_id]
            selected[doc_id] = is_toxic
    table = examples.filter(is_in("id", selected)).toArrow()
    texts = (
        table["text"]
        .take(pc.index_in(pa.array(selected, table["id"].type), table["id"]))
        .combine_chunks()
    )
    return list(selected), texts, np.array(list(selected.values()), bool)


def _train_dictionaries(
    words: pa.ListArray, is_toxic: np.ndarray, dictionary_bytes: int
) -> CompressionDictionaries:
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    in_toxic_doc = np.repeat(is_toxic, np.diff(words.offsets.to_numpy()))
    toxic_counts, ordinary_counts = (
        _count_distinct_contexts(codes[mask], len(vocabulary))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    is_discriminative = _select_discriminative_words(
        vocabulary, toxic_counts, ordinary_counts
    )

    vocab_bytes = vocabulary.cast(pa.binary())
    toxic_content = _train_zstd_dictionary(
        vocab_bytes.filter(is_discriminative).to_pylist(), dictionary_bytes
    )
    toxic_saving = _make_saving_fn(toxic_content)
    confusable = [
        word
        for word in vocab_bytes.filter(
            (ordinary_counts > 0) & ~is_discriminative
        ).to_pylist()
        if toxic_saving(word) > 0
    ]
    return CompressionDictionaries(
        toxic_content, _train_zstd_dictionary(confusable, dictionary_bytes)
    )


def _count_distinct_contexts(codes: np.ndarray, vocab_size: int) -> np.ndarray:
    """Count each word's distinct (previous, next) word pairs, so that duplicated passages count once."""
    word_ids = codes.astype(np.int64)
    _, first_idx = np.unique(
        (word_ids * vocab_size + np.roll(word_ids, 1)) * vocab_size
        + np.roll(word_ids, -1),
        return_index=True,
    )
    return np.bincount(word_ids[first_idx], minlength=vocab_size)


def _select_discriminative_words(
    vocabulary: pa.Array, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that indicate toxic text, or of all toxic-only words if the sample is too small."""
    totals = np.maximum([[toxic_counts.sum()], [ordinary_counts.sum()]], 1)

    def is_overrepresented(counts: np.ndarray, min_evidence: float) -> np.ndarray:
        lift = (counts / totals) / (np.maximum(counts.sum(axis=0), 1) / totals.sum())
        evidence = (counts * np.log(np.where(counts > 0, lift, 1))).sum(axis=0)
        return (lift[0] > _MIN_RATE_RATIO * lift[1]) & (evidence >= min_evidence)

    counts = np.array([toxic_counts, ordinary_counts])
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_discriminative = is_overrepresented(counts, _MIN_EVIDENCE)
    for stem_length in _STEM_CHARS:
        is_longer = lengths > stem_length
        stem_ids = (
            pc.utf8_slice_codeunits(vocabulary.filter(is_longer), 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_discriminative[is_longer] |= is_overrepresented(
            np.array([np.bincount(stem_ids, row[is_longer]) for row in counts]),
            _MIN_EVIDENCE,
        )[stem_ids]
    return is_overrepresented(counts, 0) & (
        is_discriminative if is_discriminative.any() else ordinary_counts == 0
    )


def _train_zstd_dictionary(words: Sequence[bytes], dictionary_bytes: int) -> bytes:
    samples = [_WINDOW_TEMPLATE % word for word in words]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=1024, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use their concatenation as a raw dictionary.
        return b"".join(samples)[-dictionary_bytes:]


def _make_saving_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that computes the bytes saved by compressing a word's window with a dictionary.

    Only the dictionary's raw content is used. Its entropy tables would change lengths even when nothing matches.
    """
    # Many words share a prefix, and the faster strategies would try only one match candidate.
    search_params = {
        "strategy": zstandard.STRATEGY_BTLAZY2,
        "search_log": 6,
        "hash_log": 17,
        "chain_log": 18,
    }
    parameters = zstandard.ZstdCompressionParameters(
        min_match=_MIN_MATCH, window_log=20, **search_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    padded_template = _WINDOW_TEMPLATE + _PADDING
    overhead = len(compress(padded_template % b""))
    return lambda word: len(word) + overhead - len(compress(padded_template % word))


def _compute_window_savings(
    words: pa.ListArray, saving_fn: Callable[[bytes], int]
) -> np.ndarray:
    """Return the bytes saved for every window, compressing each distinct window only once."""
    encoded = words.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(saving_fn, distinct_words), np.int32, len(distinct_words))[
        encoded.indices.to_numpy()
    ]


def _max_toxic_shares(is_toxic_window: np.ndarray, words: pa.ListArray) -> np.ndarray:
    """Return each text's highest smoothed share of toxic windows, over spans containing 1, 2, 3, 5, 8, ... of them."""
    positions = np.flatnonzero(is_toxic_window)
    max_shares = np.zeros(len(words))
    count = 1
    row_idx = np.searchsorted(words.offsets.to_numpy(), positions, "right") - 1
    while count <= len(positions):
        starts = np.flatnonzero(
            row_idx[: len(row_idx) - count + 1] == row_idx[count - 1 :]
        )
        np.maximum.at(
            max_shares,
            row_idx[starts],
            count
            / (positions[starts + count - 1] - positions[starts] + 1 + PRIOR_WORDS),
        )
        count = math.ceil(1.5 * count)
    return max_shares


def _shares_by_saving(
    words: pa.ListArray, saving_fn: Callable[[bytes], int]
) -> np.ndarray:
    """Compute :func:`_max_toxic_shares` for the texts, with one row per value in ``SAVING_THRESHOLDS``."""
    savings = _compute_window_savings(words, saving_fn)
    return np.array(
        [
            _max_toxic_shares(savings >= min_saving, words)
            for min_saving in SAVING_THRESHOLDS
        ]
    )


def _toxicity_score(
    shares: np.ndarray | Column, threshold: float | Column
) -> np.ndarray | Column:
    return shares**_STEEPNESS / (shares**_STEEPNESS + threshold**_STEEPNESS)
