import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tablelearn.llm.components import connected_components, spanning_stars
from tablelearn.llm.jobs import near_duplicate_report
from tablelearn.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tablelearn.runtime import small_table
from tests.llm.support import (
    ASCII_LOWER,
    assert_conflicting_columns_preserved,
    documents,
    random_prose,
    reference_components,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", range(6))
def test_linked_components_match_brute_force_hamming_search(spark, distance):
    rng, values = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            values.add(value - 2**63)
    edges = link_fingerprints(
        small_table(spark, zip(values), "fingerprint bigint"), len(values), distance
    ).collect()
    expected_pairs = close_pairs(dict(zip(values, values)), distance)
    assert reference_components(values, edges) == reference_components(
        values, expected_pairs
    )


def test_dense_cluster_is_linked_without_enumerating_all_pairs(spark):
    values = [sum(1 << bit for bit in bits) for bits in combinations(range(63), 2)]
    df = small_table(spark, zip(values), "fingerprint bigint")
    edges = link_fingerprints(df, len(values), 4).distinct().collect()
    assert set(reference_components(values, edges).values()) == {3}
    assert len(edges) < 40 * len(values)


def test_connected_components_handles_path_and_star_graphs_without_broadcast(
    spark, no_broadcast
):
    path = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *pairwise(path),
        *((1000, leaf) for leaf in range(900, 1100)),
        (7000, 7001),
        (7001, 7000),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(
            small_table(spark, [*edges, (None, 3)], "a bigint, b bigint")
        ),
        expected,
    )
    assert sorted(zip(*spanning_stars(*np.array(edges).T))) == sorted(expected)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = random_prose(1, 50_000)
    text_a = random_prose(2, 100)
    text_b = random_prose(3, 100)
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (None, long_text.upper().replace("É", "é")),
        (7, text_a),
        (7, text_a),
        (7, text_b),
    ]
    docs = documents(spark, [*rows, (9, None), (8, " "), (None, "no id at all")])
    expected_groups = [
        (5, 4),
        (4, 4),
        (None, 4),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 8),
        (8, 8),
        (None, None),
    ]
    assert_same_rows(near_duplicate_groups(docs).drop("fingerprint"), expected_groups)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [rows[1], (7, text_a), (7, text_b), (8, " "), (None, "no id at all")],
    )
    assert_conflicting_columns_preserved(deduped_df.collect())
