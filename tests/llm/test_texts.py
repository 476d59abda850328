import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelearn.llm.edit_distance import approximate_matches
from tablelearn.llm.texts import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_text_batches,
    map_texts,
    extract_normalised_words,
    slices,
)
from tablelearn.session import session_setting
from tests.llm.support import ASCII_LOWER, edit_distance


def test_normalised_words_ignore_case_and_punctuation_in_any_script():
    assert extract_normalised_words(
        pa.array(["«ÉTÉ»—l’an\u00a02日本。"])
    ).to_pylist() == [["été", "l", "an", "2", "日", "本"]]


def test_slices_are_size_bounded_and_preserve_all_rows():
    texts = pa.array(["abc", None, "x" * 50, "", "defg", "hi", "jklmn", "opq"])
    chunks = [chunk.to_pylist() for chunk in slices(texts, pc.binary_length(texts), 8)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[1:]) < 8 for chunk in chunks)


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    # Synthetic input with deliberately invalid UTF-8.
    df = spark.range(2).select(
        F.when(F.col("id") == 1, F.unhex(F.lit("61ff")).cast("string")).alias("text")
    )
    assert [
        row[0] for row in df.select(map_texts(iter, "text", "string")).collect()
    ] == ["", "a\ufffd"]


def test_batch_size_limit_is_opt_in_and_respects_existing_session_config(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    map_texts(iter, "text", "string")
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    limit_text_batches(spark)
    assert int(spark.conf.get(BATCH_BYTES_SETTING)) <= SLICE_BYTES
    with session_setting(spark, BATCH_BYTES_SETTING, "32m"):
        limit_text_batches(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120), st.data()
)
def test_bit_parallel_search_matches_reference_edit_distance(pattern, text, data):
    max_edits = data.draw(st.integers(0, len(pattern) - 1))
    matches = list(approximate_matches(pattern, text, max_edits))
    min_dist = edit_distance(pattern, text, anywhere=True)
    assert min((match.distance for match in matches), default=None) == (
        min_dist if min_dist <= max_edits else None
    )
    assert all(
        edit_distance(pattern, text[start:end]) == distance
        for start, end, distance in matches
    )
