"""Incremental text fingerprints that support adding and removing paragraphs, as built-in column expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2**32 in every lane
(Bellare and Micciancio, EUROCRYPT 1997). Paragraph order therefore does not matter, and inserting or deleting one
changes the fingerprint by that paragraph's vector alone.

The vectors contain small signed odd integers, so vectors of different paragraphs are nearly orthogonal. The angle
between two fingerprints therefore estimates the overlap between their texts. The hash protects against accidental
collisions, not deliberate collision attacks.

All functions are row-wise, accept texts of any length, and are unaffected by other columns, duplicates or empty tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.llm.texts import text_or_empty

LANES = 128
_LANE_BITS = 32
_TERM_BITS = 8
_MAX_POSITION = 2**31 - 2


def fingerprint(text: ColumnOrName, num_lanes: int = LANES) -> Column:
    """Return an ``array<int>`` multiset hash of a text's paragraphs (its non-empty lines).

    Duplicate paragraphs count once per occurrence. Null and empty texts return all zeros.
    """
    return insert_paragraphs(F.array_repeat(F.lit(0), num_lanes), text)


def insert_paragraphs(fingerprint_col: ColumnOrName, text: ColumnOrName) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null text is a no-op, and a null fingerprint stays null."""
    return _add_paragraphs(fingerprint_col, text, 1)


def delete_paragraphs(fingerprint_col: ColumnOrName, text: ColumnOrName) -> Column:
    """Subtract the paragraphs of ``text`` from a fingerprint. The inverse of :func:`insert_paragraphs`."""
    return _add_paragraphs(fingerprint_col, text, -1)


def replace_span(
    fingerprint_col: ColumnOrName,
    text: ColumnOrName,
    start: Column,
    end: Column,
    replacement: ColumnOrName,
) -> Column:
    """Return the fingerprint of ``text`` after replacing the zero-based code point range ``[start, end)``.

    ``fingerprint_col`` is the fingerprint before the edit. Only paragraphs that the span touches are rehashed.
    Positions are clamped to the text, and null means its end. A span that ends before its start is empty.
    """
    full_text = text_or_empty(text)
    start = F.greatest(F.least(start, F.lit(_MAX_POSITION)), F.lit(0))
    end = F.greatest(F.least(end, F.lit(_MAX_POSITION)), start)
    prefix = F.substring_index(F.substring(full_text, 1, start), "\n", -1)
    suffix = F.substring_index(F.substr(full_text, end + 1), "\n", 1)
    after_delete = delete_paragraphs(
        fingerprint_col,
        F.concat(prefix, F.substring(full_text, start + 1, end - start), suffix),
    )
    return insert_paragraphs(
        after_delete, F.concat(prefix, text_or_empty(replacement), suffix)
    )


def combine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge two fingerprints into one that covers all paragraphs of both texts."""
    return F.zip_with(
        column(left), column(right), lambda a, b: _wrap_to_int32(a.cast("bigint") + b)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of paragraphs that two texts share, from 0 to 1, using their fingerprints.

    Returns 1 for equal fingerprints, including those of empty texts, and 0 if either is null. The standard error is at
    most ``num_lanes ** -0.5``.
    """

    def dot_product(x: ColumnOrName, y: ColumnOrName) -> Column:
        terms = F.zip_with(column(x), column(y), lambda a, b: a.cast("double") * b)
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    similarity = F.try_divide(
        2 * dot_product(left, right),
        dot_product(left, left) + dot_product(right, right),
    )
    return F.when(column(left) == column(right), 1.0).otherwise(
        F.least(F.greatest(similarity, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(fingerprint_col: ColumnOrName) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per lane."""
    digits = _LANE_BITS // 4
    hex_lanes = F.transform(
        column(fingerprint_col),
        lambda lane: F.lpad(F.hex(lane.bitwiseAND(2**_LANE_BITS - 1)), digits, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _add_paragraphs(
    fingerprint_col: ColumnOrName, text: ColumnOrName, multiplier: int
) -> Column:
    paragraphs = F.array_remove(F.split(text_or_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def hash_lane(digest: Column, lane: Column) -> Column:
        return F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS).bitwiseOR(1)

    def add_digest(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums, lambda total, lane: total + multiplier * hash_lane(digest, lane)
        )

    return F.aggregate(
        digests,
        column(fingerprint_col).cast("array<bigint>"),
        add_digest,
        lambda sums: F.transform(sums, _wrap_to_int32),
    )


def _wrap_to_int32(total: Column) -> Column:
    return F.shiftright(F.shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast(
        "int"
    )
