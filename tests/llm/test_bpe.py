import hashlib
import random
import struct
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablelearn.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, PrefixTable
from tablelearn.llm.jobs import load_tokenizer, token_report
from tablelearn.runtime import small_table
from tests.llm.support import documents

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000'.-1٣é日😀\u0301\x00«",
    "s",
    "ll",
    "the",
    "ing",
    "Да",
]


def reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={}
    )


def random_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return reference_encoding(tokenizer.ranks).encode_ordinary


def test_encode_matches_tiktoken_on_edge_cases_and_long_pieces(
    spark, tokenizer, expected_ids
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "ab" * 100_000,
        "-" * 20_001,
        " " * 5_000 + "x",
        *(random_text(rng, 30) for _ in range(3000)),
    ]
    encoded_df = documents(spark, [(None, text) for text in texts]).select(
        tokenizer.encode("text")
    )
    assert [row[0] for row in encoded_df.collect()] == [
        expected_ids(text or "") for text in texts
    ]


def test_whitespace_splitting_is_independent_of_next_row(spark):
    runs = [bytes(run) for length in (2, 3) for run in product(b" \n", repeat=length)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *runs, b" a"]
        )
    }
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \na", repeat=length)
    ]
    encoded_df = small_table(spark, zip(texts), "text string").select(
        BytePairTokenizer(ranks).encode("text")
    )
    assert [row[0] for row in encoded_df.collect()] == list(
        map(reference_encoding(ranks).encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(spark):
    # These merges apply only if pre-tokenization keeps the character with the preceding letter, digit or punctuation.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    pair_tokens = [
        prefix + byte for prefix in (b"a", b"1", b"!") for byte in byte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(byte_tokens + pair_tokens)}
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [prefix.join(["", *characters]) for prefix in (" a", " 1", " !")]
    encoded_df = small_table(spark, zip(texts), "text string").select(
        BytePairTokenizer(ranks).encode("text")
    )
    assert encoded_df.toArrow()[0].to_pylist() == list(
        map(reference_encoding(ranks).encode_ordinary, texts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc"),
    st.text("abc"),
    st.integers(0, 9),
)
def test_prefix_table_handles_truncate_and_append_for_any_ranks(
    tokens, prefix, suffix, length
):
    vocab = [
        *(bytes([byte]) for byte in range(256)),
        *(token.encode() for token in tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    table = PrefixTable(ranks)
    table.append(prefix.encode())
    table.truncate(length)
    # The trailing "z" prevents the whole piece from matching a single token, which would bypass BPE merging.
    table.append(f"{suffix}z".encode())
    assert table.tokens() == reference_encoding(ranks).encode_ordinary(
        f"{prefix[:length]}{suffix}z"
    )


def test_edit_and_append_match_full_reencoding(spark, tokenizer, expected_ids):
    rng = random.Random(2)
    edits = [
        (
            random_text(rng, 30),
            *sorted(rng.choices(range(40), k=2)),
            random_text(rng, 4),
        )
        for _ in range(3000)
    ]
    rows = [(expected_ids(text), *edit) for text, *edit in edits] + [
        (None, None, None, None)
    ]
    df = small_table(spark, rows, "ids array<int>, start int, end int, new string")
    updated_df = df.select(
        tokenizer.edit("ids", F.col("start"), F.col("end"), "new"),
        tokenizer.append("ids", "new"),
    )
    expected = [
        (expected_ids(text[:a] + new + text[b:]), expected_ids(text + new))
        for text, a, b, new in edits
    ]
    assert updated_df.collect() == [*expected, ([], [])]


def test_append_raises_on_unknown_token_id(spark, tokenizer):
    with pytest.raises(PythonException, match="1000000"):
        spark.range(1).select(tokenizer.append(F.lit([10**6]), F.lit("more"))).collect()


def test_decode_returns_null_for_invalid_ids(spark, tokenizer, expected_ids):
    df = small_table(
        spark,
        zip([expected_ids("hé"), [], None, [1, None], [10**6], [-1]]),
        "ids array<int>",
    )
    assert [row[0] for row in df.select(tokenizer.decode("ids")).collect()] == [
        "hé".encode(),
        b"",
        *[None] * 4,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer({b"a": 0})
