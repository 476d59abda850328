import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tablelearn.llm.jobs import shard_report
from tablelearn.llm.sharding import MIN_BUCKETS, fisher_yates, write_shards
from tests.llm.support import assert_conflicting_columns_preserved, documents
from tests.support import assert_same_rows, to_pandas


def assert_balanced_and_contiguous(pdf, shards):
    slots = pdf.groupby("shard").slot.apply(sorted)
    assert list(slots.index) == list(range(shards)) and np.ptp(slots.map(len)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_row_order_is_random_and_depends_on_seed_but_not_partitioning(spark, tmp_path):
    def shuffle_ids(name, df, seed):
        pdf = to_pandas(
            write_shards(df, str(tmp_path / name), 3, seed, bucket_bytes=2000),
            "shard",
            "slot",
        )
        files = sorted((tmp_path / name).glob("shard=*/*.parquet"))
        assert [
            row_id
            for file in files
            for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
        ] == list(pdf.id)
        return list(pdf.id)

    ids = shuffle_ids("first", spark.range(2000), 1)
    assert (
        ids
        == shuffle_ids("again", spark.range(2000).repartition(7), 1)
        != shuffle_ids("other", spark.range(2000), -2)
    )
    assert (
        abs(np.corrcoef(ids, range(2000))[0, 1]) < 0.1
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.1
    )


def test_shards_match_in_memory_two_pass_shuffle(spark, tmp_path):
    seed, num_rows, num_shards = 5, 1_001, 3

    def hash_id(row_id):
        salt = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<q", row_id), salt), signed=True
        )

    shuffled_ids = []
    for bucket in range(MIN_BUCKETS):
        row_ids = sorted(
            (
                row_id
                for row_id in range(num_rows)
                if hash_id(row_id) % MIN_BUCKETS == bucket
            ),
            key=hash_id,
        )
        rng = np.random.default_rng([seed, bucket])
        for i in range(len(row_ids)):
            j = rng.integers(i, len(row_ids))
            row_ids[i], row_ids[j] = row_ids[j], row_ids[i]
        shuffled_ids += row_ids
    splits = np.array_split(shuffled_ids, num_shards)
    expected = [
        (row_id, shard, slot)
        for shard, ids in enumerate(splits)
        for slot, row_id in enumerate(ids.tolist())
    ]
    assert_same_rows(
        write_shards(spark.range(num_rows), str(tmp_path / "shards"), num_shards, seed),
        expected,
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(spark, tmp_path):
    rows = [
        *[(1, "copy")] * 300,
        *((None, str(i)) for i in range(600)),
        (2, None),
        (3, ""),
        (4, "x" * 10**6),
    ]
    docs = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit("a"), F.lit(1))}
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 4)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_conflicting_columns_preserved(sharded_df.collect())
    pdf = to_pandas(sharded_df)
    assert_balanced_and_contiguous(pdf, 4)
    assert pdf[pdf.text == "copy"].groupby("shard").size().between(45, 105).all()


def test_fewer_rows_than_shards(spark, tmp_path):
    pdf = to_pandas(write_shards(spark.range(3), str(tmp_path / "shards"), 8))
    assert pdf.shard.nunique() == 3 and set(pdf.slot) == {0}
