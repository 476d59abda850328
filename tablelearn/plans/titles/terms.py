"""Tokenization, vocabulary and document-term matrix for job titles."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import WORD_TERMS, terms
from tablelearn.operators.vocabulary import (
    build_vocabulary,
    count_terms,
    build_term_matrix,
)
from tablelearn.runtime import materialize
from tablelearn.sources.csv_files import null_if_missing
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import JOB_TITLES, read_table


def tokenize_titles(titles: DataFrame, pattern: str = WORD_TERMS) -> DataFrame:
    """Return each ``title_id`` with its ``terms`` and ``job_category``. Empty or NA categories become null."""
    category = null_if_missing("job_category").alias("job_category")
    return titles.select(
        "title_id", terms("job_title", pattern).alias("terms"), category
    )


def read_titles(
    spark: SparkSession, input_dir: str, pattern: str = WORD_TERMS
) -> DataFrame:
    """Read and tokenize all job titles."""
    return tokenize_titles(read_table(spark, input_dir, JOB_TITLES), pattern)


def build_vocabulary_and_matrix(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the vocabulary and the matrix of term counts per title."""
    counts = materialize(count_terms(titles, "title_id", "terms"))
    vocabulary = build_vocabulary(counts).withColumnRenamed("documents", "titles")
    return vocabulary, build_term_matrix(counts, vocabulary).select(
        "title_id", "term", "term_index", "term_count"
    )


def title_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all terms in alphabetical order, with their document frequencies and total counts."""
    counts = count_terms(read_titles(spark, input_dir), "title_id", "terms")
    return build_vocabulary(counts).withColumnRenamed("documents", "titles")


def title_term_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sparse term count matrix. Publishes the ``vocabulary`` so new titles can use the same columns."""
    vocabulary, matrix = build_vocabulary_and_matrix(read_titles(spark, input_dir))
    with publish(spark, output_dir) as run:
        run.tables(vocabulary=vocabulary)
    return matrix
