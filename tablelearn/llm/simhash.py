"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a meet-in-the-middle search for matching pairs.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``r // 2`` bits of one and
within ``r - r // 2`` bits of the other. Each distinct fingerprint therefore emits all variants within half the radius,
a shuffle co-locates equal variants, and colliding fingerprints are verified and linked.

A radius of 3 produces 2,081 variants per fingerprint. To keep the shuffle small, it is keyed by a linear hash of the
variant, which maps a fingerprint's variants to only a few dozen buckets. The fingerprint is shuffled as a single row
per bucket, and the bucket's task regenerates the variants from it.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import (
    ColumnOrName,
    columns,
    integer_array,
    unique_column_name,
)
from tablelearn.llm.components import connected_components, spanning_stars
from tablelearn.llm.corpus import document_key, join_by_document
from tablelearn.llm.texts import map_texts
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import (
    materialize,
    shuffle_partitions,
    materialize_with_stats,
    task_count,
)

BITS = 64
SEED = 42
MAX_DISTANCE = 6
VARIANTS_PER_BUCKET = 2**21
_MIN_BUCKET_BITS = 8
_HASHES_PER_BATCH = 2**15


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's ``bigint`` fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined by spaces,
    weighted by its frequency. A text with fewer words forms a single shingle; a null or blank text returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(partial(map, compute_fingerprints), text, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest key
    in the connected component. Null and blank texts have fingerprint 0 and are linked as usual; long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if every key in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    components = _assign_components(
        _compute_signatures(docs, shingle_words, key, text), max_distance
    )
    return components.select(
        F.col("document.id").alias(key),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key in each of the :func:`near_duplicate_groups`, preserving all columns.

    Null keys sort last. Ties are broken by a hash of the text, then by the remaining columns.
    """
    signatures = _compute_signatures(docs, shingle_words, key, text)
    duplicates = (
        _assign_components(signatures, max_distance)
        .filter(F.col("document") != F.col("keeper"))
        .select("document")
    )
    deduplicated = join_by_document(docs, duplicates.distinct(), "left_anti", key, text)
    if signatures.groupBy("document").count().filter(F.col("count") > 1).isEmpty():
        return deduplicated
    row_number_col = unique_column_name("copy", docs.columns)
    document_window = Window.partitionBy(document_key(key, text)).orderBy(
        F.struct(*columns(docs.columns)).cast("string")
    )
    return (
        deduplicated.withColumn(row_number_col, F.row_number().over(document_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges that form the same connected components as linking all pairs within ``max_distance`` bits.

    ``num_fingerprints`` is the approximate number of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    spark = fingerprints.sparkSession
    flip_masks = _bit_flip_masks(max_distance - max_distance // 2)
    target_buckets = max(
        num_fingerprints * len(flip_masks) / VARIANTS_PER_BUCKET,
        2 * shuffle_partitions(spark),
    )
    hamming_ball = _Ball.of(
        flip_masks,
        max_distance,
        max(_MIN_BUCKET_BITS, math.ceil(math.log2(target_buckets))),
    )
    base_bucket = hamming_ball.bucket_column(F.col("fingerprint"))
    exploded = fingerprints.select(
        "fingerprint",
        base_bucket.alias("home"),
        F.explode(integer_array(hamming_ball.outer)).alias("step"),
    )
    bucketed = exploded.select(
        F.col("home").bitwiseXOR(F.col("step")).alias("bucket"), "fingerprint"
    )
    # Set the partition count explicitly: the cost depends on the variants, which the shuffle size does not reflect.
    partitioned = bucketed.repartition(
        task_count(spark, 2**hamming_ball.bucket_bits), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        lambda bucket: hamming_ball.links(bucket), "one bigint, other bigint"
    )


@dataclass(frozen=True)
class _Ball:
    """Bit-flip masks of a Hamming ball, grouped by the XOR offset from a fingerprint's bucket to its variant's.

    ``outer`` holds all masks, and ``inner`` holds those with at most ``max_distance // 2`` bits set.
    """

    max_distance: int
    bucket_bits: int
    outer: dict[int, np.ndarray]
    inner: dict[int, np.ndarray]

    @classmethod
    def of(cls, flip_masks: np.ndarray, max_distance: int, bucket_bits: int) -> "_Ball":
        offsets = _fold(flip_masks, bucket_bits)
        outer = {
            int(offset): flip_masks[offsets == offset] for offset in np.unique(offsets)
        }
        inner = {
            offset: masks[np.bitwise_count(masks) <= max_distance // 2]
            for offset, masks in outer.items()
        }
        return cls(max_distance, bucket_bits, outer, inner)

    def bucket_column(self, value: Column) -> Column:
        """Return the Spark column expression equivalent to :func:`_fold`."""
        parts = [
            F.shiftrightunsigned(value, shift)
            for shift in range(0, BITS, self.bucket_bits)
        ]
        return reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
            2**self.bucket_bits - 1
        )

    def links(self, bucket: pa.Table) -> pa.Table:
        """Return edges connecting the fingerprints that collide on a variant in this bucket.

        Fingerprints that share a variant are all within ``max_distance`` of any that has it as an inner variant,
        so one edge from each to that anchor replaces the pairwise edges.
        """
        fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
        offsets = _fold(fingerprints, self.bucket_bits) ^ bucket[
            "bucket"
        ].to_numpy().view(np.uint64)
        fingerprints_by_offset = {
            int(offset): np.sort(fingerprints[offsets == offset])
            for offset in np.unique(offsets)
        }
        anchors, anchor_variants = _expand_variants(fingerprints_by_offset, self.inner)
        sources, variants = _expand_variants(fingerprints_by_offset, self.outer)
        anchor_indices = pc.index_in(pa.array(variants), pa.array(anchor_variants))
        src = sources[anchor_indices.is_valid().to_numpy(zero_copy_only=False)]
        dst = anchors[anchor_indices.drop_null().to_numpy()]
        is_match = (src != dst) & (np.bitwise_count(src ^ dst) <= self.max_distance)
        src, dst = spanning_stars(
            src[is_match].view(np.int64), dst[is_match].view(np.int64)
        )
        return pa.table({"one": src, "other": dst})


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "little",
        signed=True,
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, key: str, text: str
) -> DataFrame:
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    return materialize(
        docs.select(document_key(key, text).alias("document"), fingerprint)
    )


def _assign_components(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``keeper`` column holding the first document in each signature's connected component."""
    sort_key = F.struct(F.col("document.id").isNull().alias("unnamed"), "document")
    fingerprints = materialize_with_stats(
        signatures.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(fingerprints.rows, fingerprints.size, max_distance)
    )
    with_roots = fingerprints.rows.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_docs = with_roots.groupBy("root").agg(
        F.min("first")["document"].alias("keeper")
    )
    canonical_lookup = lookup_join(
        with_roots, canonical_docs, "root", keys_from=with_roots
    ).select("fingerprint", "keeper")
    return lookup_join(
        signatures, canonical_lookup, "fingerprint", keys_from=signatures
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _fold(values: np.ndarray, num_bits: int) -> np.ndarray:
    """XOR-fold each value into a ``num_bits``-bit linear hash ``h``, such that ``h(a ^ b) == h(a) ^ h(b)``."""
    return reduce(
        np.bitwise_xor, (values >> shift for shift in range(0, BITS, num_bits))
    ) & (2**num_bits - 1)


def _expand_variants(
    fingerprints_by_offset: dict[int, np.ndarray], masks: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply each offset's masks to its fingerprints, and return aligned arrays of source fingerprints and variants."""
    sources = [
        np.repeat(values, len(masks[offset]))
        for offset, values in fingerprints_by_offset.items()
    ]
    variants = [
        (values[:, None] ^ masks[offset]).ravel()
        for offset, values in fingerprints_by_offset.items()
    ]
    return np.concatenate(sources), np.concatenate(variants)
