"""Streaming output must match the batch result despite out-of-order rows, incremental delivery and a crash."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablelearn import streaming

SOURCES = {
    "stream_call_upserts": "lead_calls",
    "stream_daily_hit_ratio": "lead_calls",
    "stream_income_means": "incomes",
    "stream_lead_files": "lead_lines",
    "stream_classify_titles": "job_titles",
    "stream_score_images": "stair_images",
}


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("stream_call_upserts", {"call_id": -99, "lead_id": -99}),
        ("stream_classify_titles", {"title_id": -99}),
    ],
)
def test_new_row_is_written_without_rewriting_existing_files(
    spark, input_dir, tmp_path, name, row
):
    table = pq.read_table(f"{input_dir}/{SOURCES[name]}.parquet")
    source_dir = tmp_path / f"{SOURCES[name]}.parquet"
    source_dir.mkdir()

    def ingest_batch(batch, file_name):
        pq.write_table(batch, source_dir / file_name)
        row_count = getattr(streaming, name)(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        return row_count, {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "out").rglob("part-*.parquet")
        }

    row_count, files = ingest_batch(table, "all.parquet")
    new_row_count, new_files = ingest_batch(
        pa.Table.from_pylist([row], table.schema), "one.parquet"
    )
    assert new_row_count == row_count + 1 and files.items() <= new_files.items()
    assert (
        sum(pq.read_metadata(file).num_rows for file in new_files.keys() - files.keys())
        == 1
    )
