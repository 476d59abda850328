import numpy as np
import pytest

from tablelearn.runtime import small_table
from tablelearn.sources.outputs import publish, read_output
from tests.support import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark):
    # Build random strings from characters that CSV writers and readers treat specially.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "\u2028",
        "a",
        "NA",
        "🚀",
    ]
    rng = np.random.default_rng(8)
    texts = [
        "".join(tokens[i] for i in rng.integers(len(tokens), size=n % 5))
        for n in range(6_000)
    ]
    records = list(zip(texts[::2], texts[1::2]))
    with publish(spark, None) as run:
        actual_df = run.csv(
            "texts", small_table(spark, records, "first string, second string")
        )
    assert_same_rows(
        actual_df,
        [[None if text in ("", "NA") else text for text in row] for row in records],
    )


def test_only_successful_run_replaces_previous_output(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "numbers")
    with publish(spark, output_dir) as run:
        run.tables(numbers=spark.range(1))
    with pytest.raises(RuntimeError), publish(spark, output_dir) as run:
        run.tables(numbers=spark.range(2))
        raise RuntimeError("The job fails after its first write.")
    assert read_output(spark, output_dir, "numbers").count() == 1

    with publish(spark, output_dir) as run:
        run.tables(
            numbers=read_output(spark, output_dir, "numbers").union(spark.range(2))
        )
    assert read_output(spark, output_dir, "numbers").count() == 3
    assert (
        spark.read.parquet(
            f"{tmp_path}/{(tmp_path / 'LATEST').read_text()}/numbers.parquet"
        ).count()
        == 3
    )


def test_concurrent_runs_use_separate_directories(spark, tmp_path):
    with publish(spark, str(tmp_path)) as first_run, publish(
        spark, str(tmp_path)
    ) as second_run:
        assert first_run.folder < second_run.folder
    assert second_run.folder.endswith((tmp_path / "LATEST").read_text())
