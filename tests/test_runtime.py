from types import SimpleNamespace

import pytest

from tablelearn.runtime import shared_folder, small_table, materialize_with_stats
from tablelearn.session import session_setting


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("texts", "small"), [(list("abcdefghij"), True), (["x" * 2_000], False), ([], True)]
)
def test_broadcast_threshold_uses_byte_size_not_row_count(spark, texts, small):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        materialized = materialize_with_stats(
            small_table(spark, zip(texts), "text string").distinct()
        )
    assert (materialized.size, materialized.small) == (len(texts), small)
