"""Corpus pipeline: filter toxic text, deduplicate lines and documents, remove benchmark contamination, then tokenize.

Each stage takes a session, the previous stage's output, and the input directory containing the labels and benchmark
tables. Stages preserve all input columns regardless of their names, never truncate long texts,
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import unique_column_name
from tablelearn.llm.corpus import BENCHMARK, DOCUMENTS
from tablelearn.llm.decontamination import LeakRule, drop_contaminated
from tablelearn.llm.jobs import load_tokenizer, toxicity_model
from tablelearn.llm.line_dedup import drop_repeated_lines
from tablelearn.llm.simhash import drop_near_duplicates
from tablelearn.llm.texts import limit_text_batches, text_or_empty
from tablelearn.runtime import repartition_if_few_files
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Classification depends only on the full text, so duplicate rows get the same result.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(_repartition_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in three or more documents, and update ``n_chars`` (if present) for modified texts.

    All rows are kept, even if the text is null or becomes empty. Duplicate rows count as one document.
    """
    limit_text_batches(spark)
    dropped_col = unique_column_name("dropped", docs.columns)
    df = drop_repeated_lines(docs, dropped=dropped_col)
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars",
            F.when(F.col(dropped_col) > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return df.drop(dropped_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(_repartition_documents(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. By default, items need at least five words to match.

    Null and empty texts are kept. Matching depends only on the full text, so duplicate rows get the same result.
    """
    return drop_contaminated(
        _repartition_documents(docs), read_table(spark, sf_dir, BENCHMARK), rule
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``decodes_back`` (whether the ids decode to the original text).

    All rows are kept. Null and empty texts have no tokens.
    """
    temp_col = unique_column_name("trip", docs.columns)
    df = _repartition_documents(docs).withColumn(
        temp_col, load_tokenizer().round_trip("text")
    )
    result = F.col(temp_col)
    token_columns = {
        "token_ids": result["ids"],
        "n_tokens": F.array_size(result["ids"]).cast("bigint"),
        "decodes_back": result["decoded"] == text_or_empty("text").cast("binary"),
    }
    return df.withColumns(token_columns).drop(temp_col)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, publishing each output as Parquet under the stage name."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with publish(spark, output_dir) as output:
        for name, stage in STAGES:
            docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def _repartition_documents(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and, if needed, repartition the documents to use all cores."""
    limit_text_batches(docs.sparkSession)
    return repartition_if_few_files(docs, "doc_id")
