from functools import partial

import pytest

from tablelearn.session import session_setting
from tablelearn.sources.csv_files import read_csv, read_mapped_csv
from tablelearn.sources.tables import GAMES, JOB_TITLES, read_table
from tests.support import assert_same_rows


def test_read_table_unions_train_and_unlabelled_test_files(spark, tmp_path):
    (tmp_path / "games").mkdir()
    columns = "game_id,opponent,opp_rk,at_home,expert1_pred_win,expert2_pred_win"
    (tmp_path / "games/train.csv").write_bytes(
        f'won,{columns}\r\nTRUE,1,"A, B",NA,FALSE,TRUE,\r\n'.encode()
    )
    (tmp_path / "games/test.csv").write_text(f'{columns}\n2,"NA",3,TRUE,FALSE,TRUE\n')
    expected = [
        (1, "A, B", None, False, True, None, True, "train"),
        (2, None, 3, True, False, True, None, "test"),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), GAMES), expected)


def test_single_file_supports_multiline_fields_and_missing_value_tokens(
    spark, tmp_path
):
    (tmp_path / "job_titles.csv").write_text(
        'title_id,job_title,job_category\n1,"two\nlines",NA\n2, padded ,\n'
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), JOB_TITLES),
        [(1, "two\nlines", None), (2, " padded ", None)],
    )


def test_read_table_generates_sequential_surrogate_keys_across_files(spark, tmp_path):
    (tmp_path / "job_titles").mkdir()
    (tmp_path / "job_titles/train.csv").write_text(
        "job_title,job_category\nz,sales\na,finance\na,finance\n"
    )
    (tmp_path / "job_titles/test.csv").write_text("job_title\nm\n")
    expected = [
        (1, "z", "sales"),
        (2, "a", "finance"),
        (3, "a", "finance"),
        (4, "m", None),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), JOB_TITLES), expected)


def test_read_table_applies_custom_header_mapping(spark, tmp_path):
    (tmp_path / "job_titles.csv").write_text("Category,Job.Title,ID\nsales,clerk,7\n")
    header_mapping = (
        '{"ID": "title_id", "Job.Title": "job_title", "Category": "job_category"}'
    )
    (tmp_path / "job_titles.headers.json").write_text(header_mapping)
    assert_same_rows(
        read_table(spark, str(tmp_path), JOB_TITLES), [(7, "clerk", "sales")]
    )


def test_read_mapped_csv_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        '\ufeffID,"Size, cm",Kind\n1,2.5," x, ""y"" "\n2,NaN,NA\n'
    )
    (tmp_path / "c.csv").write_text(
        "Size.cm,KIND,ID\r\n"
        + "".join(f"1e3,ignored,{key}\r\n" for key in range(3, 99))
    )
    header_mapping = {"ID": "id", "Size, cm": "size", "Size.cm": "size", "Kind": "kind"}
    read = partial(
        read_mapped_csv,
        spark,
        str(tmp_path),
        types={"id": "bigint", "size": "double", "kind": "string"},
    )
    expected = [
        (1, 2.5, ' x, "y" '),
        (2, None, None),
        *((key, 1000.0, None) for key in range(3, 99)),
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        assert_same_rows(read(header_mapping, optional=["kind"]), expected)
    with pytest.raises(ValueError, match="c.csv has no column named kind"):
        read(header_mapping)
    with pytest.raises(ValueError, match="c.csv has more than one header for size"):
        read(header_mapping | {"KIND": "size"}, optional=["kind"])


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="games.parquet"):
        read_table(spark, str(tmp_path), GAMES)


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text("Sepal.Length,phone,flag\n5.1,0123,TRUE\nNA,0456,FALSE\n")
    assert_same_rows(read_csv(spark, str(path)), [(5.1, 123, True), (None, 456, False)])
    assert_same_rows(
        read_csv(spark, str(path), {"phone": "string"}), [("0123",), ("0456",)]
    )
    with pytest.raises(ValueError, match="no column named colour"):
        read_csv(spark, str(path), {"colour": "string"})
