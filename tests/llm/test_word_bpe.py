import hashlib
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm import jobs
from tablelearn.llm.transducer import Transducer
from tablelearn.llm.vocabularies import tokenizer_file
from tablelearn.llm.word_bpe import WordPairTokenizer
from tablelearn.runtime import small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_prose,
)

# Synthetic inputs covering special tokens, combining marks, unusual case mappings and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a<|endoftext|>b <|startoftext|><|endoftext|>\u0338 <|ENDOFTEXT|> <|endof text|>",
    "e\u0301 \u0301e \u1100\u1161 ΟΔΟΣ İ \u212a ǅ  x\u0085y\x1cz 12½ 😀",
    "it's IT'S 'll ?!'s ''d o'clock",
    "a" * 30_001,
    random_prose(3, 4_000).replace(" ", ""),
    " ".join(f"a{chr(code)}B {chr(code)}" for code in range(0x400)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(jobs.WORD_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return WordPairTokenizer.load(tokenizer_file(jobs.WORD_TOKENIZER_FILE))


@pytest.mark.parametrize("max_words", [0, 50, 10_000])
def test_token_ids_are_independent_of_lexicon_size(
    spark, tokenizer, library, max_words
):
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, random_prose(4, 3_000)] * 2]
    )
    fitted = tokenizer.with_lexicon(docs, max_words=max_words)
    rows = (
        docs.withColumn("ids", fitted.encode("text"))
        .withColumn("back", fitted.decode("ids"))
        .collect()
    )
    assert [row.ids for row in rows] == [
        library.encode(row.text or "", add_special_tokens=False).ids for row in rows
    ]
    assert [row.back for row in rows] == [
        library.decode(row.ids, skip_special_tokens=False) for row in rows
    ]
    assert_conflicting_columns_preserved(rows)


def test_lexicon_stores_most_frequent_words_and_is_used_for_encoding(
    spark, tokenizer, library, tmp_path
):
    text = random_prose(5, 3_000)
    docs = documents(spark, [(1, text)])
    counts = Counter(text.encode().split())
    assert dict(tokenizer.word_counts(docs).collect()) == counts
    lexicon = Transducer.map_file(
        SparkFiles.get(tokenizer.with_lexicon(docs, max_words=20).lexicon)
    )
    entries = {
        word: ids
        for word, ids in zip(
            counts, lexicon.look_up(pa.array(list(counts))).to_pylist()
        )
        if ids
    }
    assert 14 <= len(entries) <= 20
    assert entries == {
        word: library.encode(word.decode()).ids
        for word, _ in counts.most_common(len(entries))
    }

    (tmp_path / "planted.bin").write_bytes(
        Transducer.compile({b"hello": [1, 2, 3]}).to_bytes()
    )
    spark.sparkContext.addFile(str(tmp_path / "planted.bin"))
    ids_col = WordPairTokenizer(tokenizer.description, "planted.bin").encode(
        F.lit("Hello world")
    )
    assert docs.select(ids_col).first()[0] == [1, 2, 3, *library.encode("world").ids]


def test_unknown_ids_decode_to_null_and_unsupported_tokenizers_raise(spark, tokenizer):
    df = small_table(
        spark, [(None,), ([1, None],), ([-1],), ([49_408],), ([],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(tokenizer.decode("ids")).collect()] == [
        None
    ] * 4 + [""]
    with pytest.raises(ValueError, match="lower-case words"):
        WordPairTokenizer.load(tokenizer_file(jobs.ALIGNED_TOKENIZER_FILES[0]))


KEYS = st.lists(st.sampled_from([0, 97, 255]), max_size=4).map(bytes)


@settings(deadline=None)
@given(st.dictionaries(KEYS, st.lists(st.integers(0, 1), max_size=3)), st.lists(KEYS))
def test_transducer_is_minimal_and_maps_only_its_keys(entries, extra_keys):
    transducer = Transducer.compile(entries)
    queries = [*extra_keys, *entries]
    assert transducer.look_up(pa.array(queries, pa.binary())).to_pylist() == [
        entries.get(key) for key in queries
    ]

    def state_signature(prefix):
        """Serialize the suffixes and remaining outputs after a prefix. Equal signatures can share a state."""
        suffixes = {
            key[len(prefix) :]: ids
            for key, ids in entries.items()
            if key.startswith(prefix)
        }
        while (
            all(suffixes.values()) and len({ids[0] for ids in suffixes.values()}) == 1
        ):
            suffixes = {key: ids[1:] for key, ids in suffixes.items()}
        return repr(sorted(suffixes.items()))

    assert transducer.states == 1 + len(
        {state_signature(key[:end]) for key in entries for end in range(len(key) + 1)}
    )
