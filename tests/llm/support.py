"""Synthetic text generators and naive reference implementations of shared algorithms."""

import random
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.runtime import small_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id document _document fingerprint component_id bitmap _bitmap _dropped leaks _leaks _copy score toxic words hash "
    "position row key record bytes host path rule verdict _salt _key_hash a.b"
).split()


def random_prose(seed: int, num_words: int) -> str:
    """Generate a deterministic text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "bel",
        "co",
        "dur",
        "en",
        "fi",
        "gor",
        "hu",
        "il",
        "ja",
        "ken",
        "lo",
        "mé",
        "nur",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        small_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anywhere: bool = False
) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) rows by enumerating all single edits."""
    alphabet, neighbours = set("".join(counts)), {}
    for word in counts:
        splits = [
            (word[:i], word[i + deleted :])
            for i in range(len(word) + 1)
            for deleted in (0, 1)
        ]
        candidates = (
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ["", *alphabet]
        )
        neighbours[word] = {
            candidate for candidate in candidates if candidate in counts
        } - {word}
    best = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbours.items()
        if variants
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    pairs = ((word, forms.get(word)) for word in counts)
    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in pairs
    ]
