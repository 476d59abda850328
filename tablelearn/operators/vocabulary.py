"""Vocabularies and document-term matrices built from an array column of terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import number_rows


def count_terms(documents_df: DataFrame, key_col: str, terms_col: str) -> DataFrame:
    """Return the ``term_count`` of each distinct ``term`` in each document.

    Run-length encodes each document's sorted terms to avoid a shuffle.
    """
    sorted_terms = F.col("_sorted")
    run_ends = F.col("_ends")
    end_markers = F.transform(
        sorted_terms,
        lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
    )

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        return F.struct(
            sorted_terms[end_index].alias("term"),
            run_length.cast("bigint").alias("term_count"),
        )

    return (
        documents_df.select(
            column(key_col), F.sort_array(column(terms_col)).alias("_sorted")
        )
        .withColumn("_ends", F.array_compact(end_markers))
        .select(column(key_col), F.inline(F.transform(run_ends, encode_run)))
    )


def build_vocabulary(term_counts_df: DataFrame) -> DataFrame:
    """Return each ``term`` with its alphabetical ``term_index``, document frequency and total occurrences."""
    totals_df = term_counts_df.groupBy("term").agg(
        F.count("*").alias("documents"), F.sum("term_count").alias("occurrences")
    )
    return number_rows(totals_df, ["term"], "term_index").select(
        "term", "term_index", "documents", "occurrences"
    )


def build_term_matrix(term_counts_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Join term counts to a fixed vocabulary to add ``term_index``, dropping out-of-vocabulary terms."""
    return lookup_join(
        term_counts_df, vocabulary_df.select("term", "term_index"), "term", "inner"
    )
