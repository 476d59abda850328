"""Categorical encoding with predefined levels. See ``operators.encoding`` for levels learned from data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column


def ordinal_code(value: ColumnOrName, levels: Sequence, start: int = 1) -> Column:
    """Return the value's index in ``levels``, counting from ``start``, or null if it is not found."""
    if not levels:
        return F.lit(None).cast("int")
    position = F.array_position(F.lit(list(levels)), column(value)).cast("int")
    return F.when(position > 0, position + (start - 1))


def indicator(value: ColumnOrName, level: object) -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return column(value).eqNullSafe(F.lit(level)).cast("int")


def indicator_name(prefix: ColumnOrName, level: ColumnOrName) -> Column:
    """Build the indicator column name for a level, such as City17, or CityNA for the null level."""
    return F.concat(
        column(prefix), F.coalesce(column(level).cast("string"), F.lit("NA"))
    )


def indicator_array(position: ColumnOrName, width: int) -> Column:
    """One-hot encode a 1-based ``position`` as an array of length ``width``. A null position yields all zeros."""
    idx = column(position).cast("int")
    one_hot = F.concat(
        F.array_repeat(F.lit(0), idx - 1),
        F.array(F.lit(1)),
        F.array_repeat(F.lit(0), width - idx),
    )
    return F.when(idx.isNotNull(), one_hot).otherwise(F.array_repeat(F.lit(0), width))


def pattern_category(
    text: ColumnOrName, patterns: Mapping[str, str], missing: str, unmatched: str
) -> Column:
    """Return the first category whose regular expression matches anywhere in the text."""
    category = F.when(column(text).isNull(), missing)
    for name, pattern in patterns.items():
        category = category.when(column(text).rlike(pattern), name)
    return category.otherwise(unmatched)
