"""Helpers for safely referencing columns whose names contain dots, spaces or other punctuation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. Column expressions are returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`column` to each of ``values``."""
    return [column(value) for value in values]


def integer_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return F.expr(
        f"cast(array({', '.join(f'{value:d}L' for value in values)}) as array<bigint>)"
    )


def is_in(name: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` filter on an integer column in a single JVM call. Supports predicate pushdown."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{quoted(name)} IN ({in_list})") if in_list else F.lit(False)


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    name = f"_{base_name}"
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name
