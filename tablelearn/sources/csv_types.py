"""Schema inference for string columns, using all values in a single aggregation across all splits."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import columns

_INTEGER = r"[+-]?[0-9]++"
_REAL = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Inf|Infinity)|NaN"
)
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The regex pattern for each SQL type. Within a family, types are ordered from narrowest to widest.
_TYPE_FAMILIES = (
    {"int": _INTEGER, "bigint": _INTEGER, "decimal(38,0)": _INTEGER, "double": _REAL},
    {"boolean": r"(?i:true|false)"},
    {"date": _DATE, "timestamp": rf"{_DATE}[ T][0-9:.]++(?:Z|[+-][0-9:]++)?"},
)


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest SQL type that fits all values of each string column.

    Nulls fit every type, and leading and trailing spaces are ignored. An empty or all-null column stays ``string``.
    Each task returns only the distinct types it observed in each column.
    """
    observed_types = df.agg(
        *[F.collect_set(_infer_value_type(text)) for text in columns(df.columns)]
    ).first()
    return dict(zip(df.columns, map(_common_type, observed_types)))


def _infer_value_type(text: Column) -> Column:
    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A *+(?:{pattern}) *+\z")

    patterns = {
        sql_type: pattern
        for family in _TYPE_FAMILIES
        for sql_type, pattern in family.items()
    }
    # One combined regex rules out most plain strings, avoiding a separate match for each type.
    inferred_type = F.when(text.isNull(), F.lit(None)).when(
        ~matches("|".join(patterns.values())), "string"
    )
    for sql_type, pattern in patterns.items():
        inferred_type = inferred_type.when(
            matches(pattern) & text.try_cast(sql_type).isNotNull(), sql_type
        )
    return inferred_type.otherwise("string")


def _common_type(met: Collection[str]) -> str:
    for family in _TYPE_FAMILIES:
        if met and set(met) <= family.keys():
            return max(met, key=list(family).index)
    return "string"
