import csv
import random

import pytest

from tablelearn.session import session_setting
from tablelearn.sources import csv_records
from tablelearn.sources.csv_files import read_csv, read_mapped_csv
from tablelearn.sources.tables import read_new_rows
from tests.support import assert_same_rows

TYPES = {"row": "bigint", "id": "int", "note": "string"}


@pytest.fixture
def small_splits(spark):
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_parallel_multiline_read_matches_whole_file_read(
    spark, tmp_path, small_splits, broadcast_limit
):
    rng = random.Random(0)
    path = tmp_path / "notes.csv"
    notes = [
        "x" + "".join(rng.choices(['"', "\n", "\n\n", ",", "é", "id,note", " "], k=9))
        for _ in range(200)
    ]
    notes[50], notes[199] = "longer than a split\n" * 150, "ends the file\n" * 60
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("id", "note"), *enumerate(notes)]
        )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        df = read_csv(
            spark, str(path), {"id": "int", "note": "string"}, multi_line=True
        )
        numbered_df = read_csv(
            spark, str(path), TYPES, multi_line=True, row_number="row"
        )
    # Skip the partition check when broadcasting is disabled: Spark coalesces these small partitions after a shuffle.
    assert broadcast_limit == "-1" or df.rdd.getNumPartitions() > 10
    assert_same_rows(numbered_df, [(i + 1, i, note) for i, note in enumerate(notes)])
    assert_same_rows(
        df,
        read_csv(
            spark, str(path), dict(df.dtypes), multi_line=True, whole_files=True
        ).collect(),
    )


@pytest.mark.parametrize(
    "ending", ["", '2,"again\n'], ids=["never closed", "closed too late"]
)
def test_read_csv_rejects_unclosed_quote(
    spark, tmp_path, small_splits, monkeypatch, ending
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1_000)
    (tmp_path / "a.csv").write_text('id,note\n0,"stray\n' + "1,sound\n" * 500 + ending)
    with pytest.raises(ValueError, match="a.csv has a quote that is not closed"):
        read_csv(spark, str(tmp_path), {"id": "int"}, multi_line=True)


def test_read_mapped_csv_rejects_truncated_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,note,more\n1,whole,x\n2,cut")
    with pytest.raises(
        Exception, match="a.csv has a record that does not fit its header"
    ):
        read_mapped_csv(spark, str(tmp_path), {"ID": "id"}, {"id": "int"})


def test_read_new_rows_preserves_extra_columns_and_requires_features(spark):
    df = spark.range(1).selectExpr("'mine' AS other", "'7' AS id")
    assert_same_rows(
        read_new_rows(spark, df, {"id": "int", "label": "int"}, ["label"]),
        [("mine", 7, None)],
    )
    with pytest.raises(ValueError, match="no column named size"):
        read_new_rows(spark, df, {"size": "int"})
