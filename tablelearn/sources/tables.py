"""Input table schemas and the readers that load them from an input directory."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, quoted
from tablelearn.operators.reshape import union_tables
from tablelearn.sources.csv_files import read_csv
from tablelearn.sources.filesystem import exists, is_folder, read_text

SPLITS = ("train", "test")


@dataclass(frozen=True)
class Table:
    """A named input table with a declared schema.

    Attributes:
        label: The label column, which is optional in test files.
        free_text: Whether values may contain newlines.
    """

    name: str
    types: Mapping[str, str]
    label: str | None = None
    free_text: bool = False

    @property
    def key(self) -> str:
        """The primary key, which is the first column."""
        return next(iter(self.types))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.types.items()
        )

    @property
    def file_types(self) -> dict[str, str]:
        """The column types of a train or test file, excluding ``split``, which is derived from the file name."""
        return {
            name: sql_type for name, sql_type in self.types.items() if name != "split"
        }


LEADS = Table(
    "leads",
    {
        "lead_id": "bigint",
        "company_name": "string",
        "type_of_business": "string",
        "facebook_likes": "int",
        "twitter_followers": "int",
        "website": "string",
        "phone_number": "string",
        "contact": "string",
        "sale": "boolean",
        "split": "string",
    },
    label="sale",
    free_text=True,
)
LEAD_LINES = Table(
    "lead_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
LEAD_CALLS = Table(
    "lead_calls",
    {
        "call_id": "bigint",
        "lead_id": "bigint",
        "called_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "contact": "string",
        "sale": "boolean",
    },
)
INCOMES = Table(
    "incomes",
    {
        "person_id": "bigint",
        "country_id": "bigint",
        "region_id": "bigint",
        "city_id": "bigint",
        "income": "double",
        "split": "string",
    },
    label="income",
)
GEO_CITIES = Table(
    "geo_cities",
    {
        "city_id": "bigint",
        "region_id": "bigint",
        "city_name": "string",
        "planned_samples": "int",
    },
)
GEO_REGIONS = Table(
    "geo_regions",
    {"region_id": "bigint", "country_id": "bigint", "region_name": "string"},
)
GEO_COUNTRIES = Table(
    "geo_countries", {"country_id": "bigint", "country_name": "string"}
)
DART_THROWS = Table(
    "dart_throws",
    {
        "throw_id": "bigint",
        "x_coord": "double",
        "y_coord": "double",
        "competitor": "string",
        "split": "string",
    },
    label="competitor",
)
STAIR_IMAGES = Table(
    "stair_images",
    {
        "image_id": "bigint",
        "r1c1": "int",
        "r1c2": "int",
        "r2c1": "int",
        "r2c2": "int",
        "is_stairs": "int",
        "split": "string",
    },
    label="is_stairs",
)
FLOWERS = Table(
    "flowers",
    {
        "flower_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
        "split": "string",
    },
    label="species",
)
JOB_TITLES = Table(
    "job_titles",
    {"title_id": "bigint", "job_title": "string", "job_category": "string"},
    label="job_category",
    free_text=True,
)
GAMES = Table(
    "games",
    {
        "game_id": "bigint",
        "opponent": "string",
        "opp_rk": "int",
        "at_home": "boolean",
        "expert1_pred_win": "boolean",
        "expert2_pred_win": "boolean",
        "won": "boolean",
        "split": "string",
    },
    label="won",
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate that matches rows in the test split."""
    return F.col("split") == "test"


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from the first of these paths that exists in ``input_dir``.

    1. ``<name>.parquet``
    2. ``<name>.csv``
    3. ``<name>/train.csv`` and ``<name>/test.csv``, whose names set the ``split``; the test file may omit the label

    Each path can be a single file or a directory. If CSV files have no key column, row numbers are used as the key.
    An optional ``<name>.headers.json`` maps their headers to the declared column names.
    """
    stem = f"{input_dir}/{table.name}"
    if exists(spark, f"{stem}.parquet"):
        return spark.read.schema(table.schema).parquet(f"{stem}.parquet")
    headers = (
        json.loads(read_text(spark, f"{stem}.headers.json"))
        if exists(spark, f"{stem}.headers.json")
        else {}
    )
    read = partial(
        read_csv,
        spark,
        multi_line=table.free_text,
        row_number=table.key,
        headers=headers,
    )
    if exists(spark, f"{stem}.csv"):
        return read(f"{stem}.csv", table.types)
    if not exists(spark, f"{stem}/train.csv"):
        raise FileNotFoundError(
            f"Found none of {stem}.parquet, {stem}.csv and {stem}/train.csv."
        )
    train = read(f"{stem}/train.csv", table.file_types)
    test = read(f"{stem}/test.csv", table.file_types, [table.label])
    if table.key not in [
        headers.get(name, name)
        for name in spark.read.csv(f"{stem}/test.csv", header=True).columns
    ]:
        max_train_key = train.agg(F.max(table.key)).first()[0] or 0
        test = test.withColumn(table.key, F.col(table.key) + max_train_key)
    return union_tables({"train": train, "test": test}, "split").select(
        *map(quoted, table.types)
    )


def read_new_rows(
    spark: SparkSession,
    source: DataFrame | str,
    types: Mapping[str, str],
    optional: Collection[str] = (),
    key: str | None = None,
) -> DataFrame:
    """Load rows to score from a DataFrame or a path: CSV with a header if it ends in ``.csv``, otherwise Parquet.

    Columns in ``types`` are cast to those types, and missing ``optional`` columns are filled with null. Other columns
    are preserved, as strings for CSV. If CSV files have no ``key`` column, row numbers are used as the key.
    """
    if isinstance(source, str) and source.rstrip("/").endswith(".csv"):
        default_types = dict.fromkeys(
            spark.read.csv(source, header=True).columns, "string"
        )
        return read_csv(
            spark,
            source,
            default_types | dict(types),
            optional,
            multi_line=True,
            row_number=key,
        )
    df = spark.read.parquet(source) if isinstance(source, str) else source
    if missing_cols := [name for name in types if name not in (*df.columns, *optional)]:
        raise ValueError(
            f"The rows to score have no column named {', '.join(missing_cols)}."
        )
    source_cols = {
        name: column(name) if name in df.columns else F.lit(None) for name in types
    }
    return df.withColumns(
        {name: value.cast(types[name]) for name, value in source_cols.items()}
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, from either a single file or a directory monitored for new files."""
    path = f"{input_dir}/{table.name}.parquet"
    if not is_folder(spark, path):
        # The streaming file source requires a directory or a glob, so express the file name as a glob.
        path = f"{input_dir}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
