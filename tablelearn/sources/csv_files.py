"""Read and write trusted, well-formed CSV files with a header row. For untrusted input, see ``csv_lines``."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.functions.numeric import finite
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import number_rows
from tablelearn.runtime import MaterializedTable, materialize, materialize_with_stats
from tablelearn.sources.csv_records import read_records
from tablelearn.sources.csv_types import infer_column_types

# Tokens that represent a missing value. The first is used when writing nulls.
MISSING_TOKENS = ("NA", "")

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~column(text).isin(*tokens), column(text))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    missing: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
    row_number: str | None = None,
    headers: Mapping[str, str] | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of such files.

    Args:
        types: The columns to read, mapped to their SQL types. If omitted, all columns are read and the schema
            is inferred from all non-missing values, which requires an extra pass.
        optional: Columns in ``types`` that are filled with null if absent from the files.
        missing: Tokens to read as null, whether quoted or not.
        multi_line: Whether quoted values may contain newlines. Such files are still read in splits (see
            ``csv_records``), and the selected columns are materialized.
        row_number: A column to generate if absent from the files, as a 1-based row number in file and line order.
        headers: Mapping from source header to column name, for headers that need renaming.
        whole_files: Read each multiline file in a single task instead, which saves a scan when all files are small.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    df, infer_schema = reader.csv(path, nullValue=missing[0]), types is None
    renamed_cols = [
        column(header).alias((headers or {}).get(header, header))
        for header in df.columns
    ]
    df = df.select(*renamed_cols)
    dtypes = dict(df.dtypes)
    read_in_splits = multi_line and not whole_files
    needs_row_number = row_number and row_number not in dtypes
    types = types or dtypes | ({row_number: "bigint"} if needs_row_number else {})
    missing_cols = [
        name for name in types if name not in (*dtypes, *optional, row_number)
    ]
    if missing_cols:
        raise ValueError(f"{path} has no column named {', '.join(missing_cols)}.")

    if read_in_splits:
        df = _read_fields_by_header(
            spark,
            path,
            [name for name in types if name in dtypes],
            headers or {},
            (),
            multi_line,
        )
    elif needs_row_number:
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        df = df.select(
            *[column(name) for name in types if name in dtypes], sort_key.alias("_line")
        )
    if needs_row_number:
        df, dtypes[row_number] = (
            number_rows(materialize(df), ["_line"], row_number),
            "bigint",
        )
    elif read_in_splits:
        df = materialize(df.drop("_line"))

    def clean_col(name: str) -> Column:
        if name not in dtypes:
            return F.lit(None)
        return (
            null_if_missing(name, missing) if dtypes[name] == "string" else column(name)
        )

    if infer_schema:
        types |= infer_column_types(
            df.select(
                *[
                    clean_col(name).alias(name)
                    for name in types
                    if dtypes[name] == "string"
                ]
            )
        )
    return df.select(
        *[
            clean_col(name).cast(sql_type).alias(name)
            for name, sql_type in types.items()
        ]
    )


def read_mapped_csv(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str],
    types: Mapping[str, str],
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a directory of CSV files whose header names and column order differ, handling all layouts at once.

    Columns are resolved against each file's own header, as in :func:`header_layouts`. Missing-value tokens and
    non-finite numbers become null. See :func:`read_csv` for the other arguments. The read fails if a record has
    malformed quoting or a different field count than its header.
    """

    def parse_col(name: str, sql_type: str) -> Column:
        typed = null_if_missing(name).cast(sql_type)
        return finite(typed) if sql_type in ("float", "double") else typed

    raw_df = _read_fields_by_header(spark, folder, types, headers, optional, multi_line)
    return materialize(
        raw_df.select(
            *[parse_col(name, sql_type).alias(name) for name, sql_type in types.items()]
        )
    )


def header_layouts(
    header_lines: DataFrame,
    names: Collection[str],
    headers: Mapping[str, str],
    optional: Collection[str] = (),
) -> MaterializedTable:
    """Return each file's field count (``width``) and the 0-based ``positions`` of the named columns, -1 if absent.

    ``header_lines`` contains a file identifier followed by that file's header ``fields``. Fields are renamed using
    ``headers``, and unmapped fields keep their names. Names must match exactly, and extra fields are ignored.
    An unmapped empty field gets Spark's default name: ``_c`` followed by its position.

    Raises:
        ValueError: If a file is missing a column that is not ``optional``, or has duplicate headers for a column.
    """
    file_col = header_lines.columns[0]
    targets = F.lit(list(names))
    header_map = F.map_from_arrays(
        *(F.lit(list(seq)).cast("array<string>") for seq in (headers, headers.values()))
    )
    fields = F.coalesce("fields", F.array())
    if "" not in headers:
        fields = F.transform(
            fields,
            lambda field, i: F.when(field != "", field).otherwise(
                F.concat(F.lit("_c"), i)
            ),
        )
    mapped_names = F.transform(
        fields, lambda field: F.coalesce(F.try_element_at(header_map, field), field)
    )
    layouts = materialize_with_stats(
        header_lines.select(column(file_col), mapped_names.alias("meant")).select(
            column(file_col),
            F.array_size("meant").alias("width"),
            F.transform(
                targets, lambda name: F.array_position("meant", name).cast("int") - 1
            ).alias("positions"),
            F.array_except(
                F.lit([name for name in names if name not in optional]), "meant"
            ).alias("absent"),
            F.filter(
                targets,
                lambda name: F.size("meant") - F.size(F.array_remove("meant", name))
                > 1,
            ).alias("doubled"),
        )
    )
    if invalid := layouts.rows.filter(
        F.array_size(F.concat("absent", "doubled")) > 0
    ).first():
        reason = "no column named" if invalid.absent else "more than one header for"
        raise ValueError(
            f"File {invalid[file_col]} has {reason} {', '.join(invalid.absent or invalid.doubled)}."
        )
    return layouts._replace(rows=layouts.rows.drop("absent", "doubled"))


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write one CSV file with a header per partition, in row order. ``path`` must not exist unless ``append``."""
    df.write.options(**_DIALECT, nullValue=MISSING_TOKENS[0]).csv(
        path, mode="append" if append else "error"
    )


def _read_fields_by_header(
    spark: SparkSession,
    path: str,
    names: Collection[str],
    headers: Mapping[str, str],
    optional: Collection[str],
    multi_line: bool,
) -> DataFrame:
    """Read the named fields of each record as strings, with the record's source position as ``_line``."""
    records = read_records(spark, path, multi_line)
    layouts = header_layouts(records.headers, names, headers, optional)
    joined = lookup_join(
        records.body, layouts.rows, "file", small=layouts.small, keys_from=records.body
    )
    error = F.raise_error(
        F.format_string("File %s has a record that does not fit its header.", "file")
    )
    validated = joined.filter(
        F.when(F.array_size("fields") == F.col("width"), True).otherwise(error)
    )
    field_cols = [
        F.get("fields", F.col("positions")[i]).alias(name)
        for i, name in enumerate(names)
    ]
    return validated.select(*field_cols, F.col("place").alias("_line"))
