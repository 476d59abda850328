import base64
import hashlib
import re
from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelearn.llm import jobs
from tablelearn.llm.alignment import TokenizerPair, align_corpus
from tablelearn.llm.vocabularies import tokenizer_file
from tests.llm.support import documents, random_prose
from tests.support import assert_same_rows, executed_plans

FILES = jobs.ALIGNED_TOKENIZER_FILES


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that builds aligned token groups by always advancing the side with the lower byte offset."""
    bpe = Tokenizer.from_file(str(tokenizer_file(FILES[0])))
    spm = SentencePieceProcessor()
    bpe.encode_special_tokens = True
    spm.load(str(tokenizer_file(FILES[1])))
    lines = map(
        bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    pieces = map(spm.id_to_piece, range(len(spm)))
    vocabs = (
        {int(token_id): base64.b64decode(token) for token, token_id in lines},
        [
            (
                bytes([int(p[1:-1], 16)])
                if re.fullmatch("<0x..>", p)
                else p.replace("▁", " ").encode()
            )
            for p in pieces
        ],
    )

    @cache
    def align_tokens(text):
        encodings = bpe.encode(f" {text}", add_special_tokens=False).ids, spm.encode(
            text
        )
        if any(
            b"".join(vocab[i] for i in ids) != f" {text}".encode()
            for vocab, ids in zip(vocabs, encodings)
        ):
            return []
        groups = []
        remaining = [ids[::-1] for ids in encodings]
        offsets = [0, 0]
        while any(remaining):
            if offsets[0] == offsets[1]:
                groups.append(([], []))
            side = int(offsets[1] < offsets[0])
            groups[-1][side].append(token_id := remaining[side].pop())
            offsets[side] += len(vocabs[side][token_id])
        return groups

    return align_tokens


def reference_alignment(rows, align_tokens):
    """Compute the expected document and token-pair rows without deduplicating texts."""
    aligned = [(doc_id, align_tokens(text or "")) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    doc_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups in aligned
    ]
    return doc_rows, [
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    ]


def test_alignment_counts_all_duplicates_and_tokenizes_in_one_pass(
    spark, groups_of, no_broadcast, many_partitions
):
    # Synthetic inputs. Tokenizer B uses U+2581 to represent a space, so that character does not round-trip.
    edge_cases = [
        None,
        "",
        " ",
        "a ▁ b",
        "<s> <unk> <|endoftext|> <0x41>",
        "  two\r\n\n\tlines ",
        "😀日本語\x00 ꙮ",
        "I'll",
    ]
    rows = [
        *enumerate(edge_cases),
        (None, "no id"),
        (None, "no id"),
        *[(9, random_prose(1, 30))] * 40,
        (9, random_prose(2, 30)),
    ]
    rows.append((10, random_prose(3, 90_000)))
    tokenizers, (doc_rows, pairs) = TokenizerPair.load(
        *map(tokenizer_file, FILES)
    ), reference_alignment(rows, groups_of)
    with executed_plans(spark) as plans:
        alignment = align_corpus(documents(spark, rows), tokenizers)
        assert_same_rows(alignment.documents, doc_rows)
        assert_same_rows(alignment.pairs, pairs)
    assert [doc_id for doc_id, n_a, *_ in doc_rows if not n_a] == [0, 1, 3]
    assert sum("ArrowEvalPython" in plan for plan in plans) == 1


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenizerPair.load(*map(tokenizer_file, (jobs.WORD_TOKENIZER_FILE, FILES[1])))
