"""Detect license text in documents using n-gram diagonal voting.

Each word n-gram is hashed and joined to an inverted index of the templates. A hit votes for a diagonal: its document
position minus its template position. An exact copy puts all its votes on one diagonal, while insertions and deletions
shift later votes to a nearby one, so neighbouring diagonals are merged into a band. Bands with enough votes are
verified by computing the edit distance between the template and the words around the band. The vote threshold never
rejects a span within the edit limit, so the results equal a brute-force comparison of every template with every text.

Voting shuffles only the hits and fully resolves exact-match templates. Documents with a candidate band for a fuzzy
template are then fetched by a lookup join, which shuffles texts only if there are too many candidates to broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import integer_array
from tablelearn.llm.corpus import document_key
from tablelearn.llm.edit_distance import approximate_matches
from tablelearn.llm.license_templates import TEMPLATES, Template
from tablelearn.llm.texts import map_texts, slices, split_words, text_or_empty
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, small_table, materialize_with_stats

# Size limit for the broadcast templates. All published licenses combined have fewer words than this.
MAX_TEMPLATE_WORDS = 2_000_000

# Number of n-grams built at a time for a long text.
_CHUNK_SIZE = 2**15
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, template: int, label: string, similarity: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs`` with its key, ``n_words``, and the sorted ``spans`` that match a template.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. Each span has
    zero-based ``start`` and exclusive ``end`` word offsets, a ``template`` index, a ``label``, and a ``similarity``
    of 1 minus the edits per template word. Among spans ending at consecutive words only the closest is kept, but
    exact-match templates are reported at every position, even where the matches overlap.

    Null and empty texts have no words or spans, and long texts are not truncated. Duplicate rows and null or duplicate
    keys each get the result for their own text. Other columns are ignored, and empty input gives empty output.
    """
    template_words = split_words(
        pa.array([template.text for template in templates], pa.string())
    ).to_pylist()
    lengths = list(map(len, template_words))
    edit_limits = [
        int(round(length * (1 - template.min_similarity), 9))
        for length, template in zip(lengths, templates)
    ]
    # Each edit removes at most ngram_size votes (the q-gram lemma).
    min_votes = [
        length - ngram_size + 1 - ngram_size * max_edits
        for length, max_edits in zip(lengths, edit_limits)
    ]
    if min(min_votes, default=1) < 1 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each template needs {ngram_size} words, and as many more for each edit that it allows. "
            f"All together may have {MAX_TEMPLATE_WORDS:,} at most."
        )

    templates_df = small_table(
        docs.sparkSession,
        enumerate(template_words),
        "template int, words array<string>",
    )
    posting = F.struct(
        "template", F.col("position").alias("offset"), F.col("gram").alias("wanted")
    )
    ngram_index = (
        _explode_ngrams(templates_df, ngram_size)
        .groupBy("hash")
        .agg(F.collect_list(posting).alias("places"))
    )
    words = map_texts(partial(map, split_words), text_col, "array<string>").alias(
        "words"
    )
    tokenized_df = docs.select(document_key(key_col, text_col).alias("document"), words)
    ngrams = _explode_ngrams(
        tokenized_df.withColumn("n_words", F.array_size("words").cast("bigint")),
        ngram_size,
    )
    # Keep each row's first n-gram even without a hit, so that every input row is represented downstream.
    is_first = F.coalesce("position", F.lit(0)) == 0
    hits = materialize(
        ngrams.join(F.broadcast(ngram_index), "hash", "left").filter(
            is_first | F.col("places").isNotNull()
        )
    )

    def lookup_by_template(values: Sequence[int]) -> Column:
        return integer_array(values)[F.col("template")]

    max_edits = lookup_by_template(edit_limits)
    label = F.lit([template.label for template in templates])[F.col("template")]
    bands = _group_diagonal_bands(hits, max_edits).filter(
        F.col("votes") >= lookup_by_template(min_votes)
    )
    start = (
        F.greatest(F.col("lowest") - max_edits, F.lit(0)).cast("bigint").alias("start")
    )
    end = (
        (F.col("highest") + lookup_by_template(lengths) + max_edits)
        .cast("bigint")
        .alias("end")
    )
    exact_span = F.struct(
        start, end, "template", label.alias("label"), F.lit(1.0).alias("similarity")
    )
    spans = bands.filter(max_edits == 0).select("document", exact_span.alias("span"))

    candidate_ranges = F.sort_array(
        F.collect_list(F.struct("template", start, end))
    ).alias("stretches")
    candidates = materialize_with_stats(
        bands.filter(max_edits > 0).groupBy("document").agg(candidate_ranges)
    )
    if candidates.size:
        texts = docs.select(
            document_key(key_col, text_col).alias("document"),
            text_or_empty(text_col).alias("text"),
        )
        candidate_docs = lookup_join(
            texts,
            candidates.rows,
            "document",
            "inner",
            candidates.small,
            hits.filter(is_first),
        )
        spans = spans.union(
            candidate_docs.select(
                "document",
                F.explode(_verify_spans(templates, template_words, edit_limits)),
            )
        )
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    result_df = hits.filter(is_first).join(spans_by_doc, "document", "left")
    return result_df.select(
        F.col("document.id").alias(key_col),
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _explode_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into a (``position``, ``gram``, ``hash``) row per n-gram, or one null n-gram if it has none."""
    num_ngrams = F.greatest(F.array_size("words") - ngram_size + 1, F.lit(0))
    chunk_start = F.col("first")
    chunks = df.withColumn(
        "first",
        F.explode(
            F.sequence(
                F.lit(0), F.greatest(num_ngrams - 1, F.lit(0)), F.lit(_CHUNK_SIZE)
            )
        ),
    )
    length = F.least(num_ngrams - chunk_start, F.lit(_CHUNK_SIZE))
    ngram_array = F.arrays_zip(
        *[
            F.slice("words", chunk_start + shift + 1, length)
            for shift in range(ngram_size)
        ]
    )
    ngrams = chunks.select(
        "*", F.posexplode_outer(ngram_array).alias("position", "gram")
    )
    return ngrams.withColumns(
        {"position": chunk_start + F.col("position"), "hash": F.xxhash64("gram")}
    ).drop("words", "first")


def _group_diagonal_bands(hits: DataFrame, max_edits: Column) -> DataFrame:
    """Group diagonals at most ``max_edits`` apart into bands, with total ``votes`` and ``lowest``/``highest`` bounds.

    To rule out hash collisions, a hit votes only if its words equal the template's.
    """
    matches = hits.select("document", "position", "gram", F.inline("places")).filter(
        F.col("gram") == F.col("wanted")
    )
    diagonals = matches.groupBy(
        "document", "template", (F.col("position") - F.col("offset")).alias("diagonal")
    ).agg(F.array_size(F.collect_set("position")).alias("votes"))
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_edits
    banded_df = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded_df.groupBy("document", "template", "band").agg(
        F.sum("votes").alias("votes"),
        F.min("diagonal").alias("lowest"),
        F.max("diagonal").alias("highest"),
    )


def _verify_spans(
    templates: Sequence[Template],
    template_words: Sequence[list[str]],
    edit_limits: Sequence[int],
) -> Column:
    """Search the candidate ranges (``stretches``) of ``text`` and return the spans within the edit limit."""

    def find_spans(words: pa.Array, candidate_ranges: list[dict]) -> Iterator[tuple]:
        for template_id, low, high in _merge_overlapping_ranges(candidate_ranges):
            pattern = template_words[template_id]
            for start, end, distance in approximate_matches(
                pattern, words[low:high].to_pylist(), edit_limits[template_id]
            ):
                yield low + start, low + end, template_id, templates[
                    template_id
                ].label, 1 - distance / len(pattern)

    def verify(texts: pa.Array, candidate_ranges: pa.Array) -> pa.Array:
        word_arrays = (
            words.values
            for batch in slices(texts, pc.binary_length(texts))
            for words in split_words(batch)
        )
        return pa.array(
            [
                list(find_spans(words, ranges.as_py()))
                for words, ranges in zip(word_arrays, candidate_ranges)
            ],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return F.arrow_udf(verify, _SPANS_SCHEMA).asNondeterministic()(
        F.make_valid_utf8("text"), "stretches"
    )


def _merge_overlapping_ranges(ranges: list[dict]) -> list[list[int]]:
    """Merge sorted (template, start, end) ranges that overlap or touch within a template, to avoid duplicate spans."""
    merged = []
    for template_id, start, end in map(dict.values, ranges):
        if merged and merged[-1][0] == template_id and start <= merged[-1][2]:
            merged[-1][2] = end
        else:
            merged.append([template_id, start, end])
    return merged
