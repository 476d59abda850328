import csv

from tablelearn.runtime import small_table
from tablelearn.session import session_setting
from tablelearn.sources.csv_files import read_csv
from tablelearn.sources.csv_types import infer_column_types
from tests.support import assert_same_rows

# One case per column: (common value, single outlier value, expected inferred type).
CASES = [
    ("1", "-2147483648", "int"),
    ("1", "2147483648", "bigint"),
    ("1", "9" * 38, "decimal(38,0)"),
    ("1", "9" * 39, "double"),
    ("1", ".5e-3", "double"),
    ("1.5", "-Inf", "double"),
    ("TRUE", "false", "boolean"),
    ("2024-02-29", "NA", "date"),
    ("2024-02-29", "2024-03-01 10:30:00", "timestamp"),
    ("2024-02-29", "2023-02-29", "string"),
    ("TRUE", "1", "string"),
    ("1", "2\n3", "string"),
    ("y", "n", "string"),
    ("NA", "NA", "string"),
]


def test_parallel_schema_inference_matches_native_spark_reader(spark, tmp_path):
    path, (common_row, outlier_row, expected_types) = tmp_path / "mixed.csv", zip(
        *CASES
    )
    header = ["", "note", *(f"c{i}" for i in range(len(CASES)))]
    records = [common_row] * 150 + [outlier_row] + [common_row] * 20
    with path.open("w", newline="") as file:
        numbered_records = [
            (i, 'two\n"lines"', *record) for i, record in enumerate(records)
        ]
        csv.writer(file, lineterminator="\n").writerows([header, *numbered_records])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        df = read_csv(spark, str(path), multi_line=True)
    expected_df = spark.read.csv(
        str(path),
        header=True,
        escape='"',
        nullValue="NA",
        multiLine=True,
        inferSchema=True,
    )
    assert [sql_type for _, sql_type in df.dtypes] == ["int", "string", *expected_types]
    assert df.dtypes == expected_df.dtypes and df.rdd.getNumPartitions() > 10
    assert sorted(df.collect()) == expected_df.collect()


def test_schema_inference_ignores_missing_value_tokens(spark, tmp_path):
    (path := tmp_path / "gaps.csv").write_text("Size.cm,seen\n?,TRUE\n 4 ,NA\n,?\n")
    for multi_line in (False, True):
        df = read_csv(
            spark,
            str(path),
            missing=["NA", "?", ""],
            multi_line=multi_line,
            row_number="row",
        )
        assert df.dtypes == [("Size.cm", "int"), ("seen", "boolean"), ("row", "bigint")]
        assert_same_rows(df, [(None, True, 1), (4, None, 2), (None, None, 3)])


def test_empty_columns_default_to_string(spark):
    assert infer_column_types(small_table(spark, [], "a string, b string")) == {
        "a": "string",
        "b": "string",
    }
