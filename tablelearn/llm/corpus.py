"""Corpus table schemas and helpers for joining results back to their documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, unique_column_name
from tablelearn.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    free_text=True,
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"}, free_text=True)
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, free_text=True
)


def document_key(key: str, text: str) -> Column:
    """Build a composite key, ``id`` plus a ``digest`` of id and text, that tolerates null or duplicate ids.

    The key is never null and sorts by id, nulls first. Rows with the same key are duplicates of one document.
    """
    return F.struct(
        column(key).alias("id"), F.xxhash64(column(key), column(text)).alias("digest")
    )


def join_by_document(
    docs: DataFrame, results: DataFrame, how: str, key: str, text: str
) -> DataFrame:
    """Join documents to a narrow results table whose first column is a unique :func:`document_key`.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join shuffles the texts once, unsorted.
    """
    join_key = unique_column_name("document", docs.columns + results.columns[1:])
    keyed_results = results.withColumnRenamed(results.columns[0], join_key).hint(
        "shuffle_hash"
    )
    return (
        docs.withColumn(join_key, document_key(key, text))
        .join(keyed_results, join_key, how)
        .drop(join_key)
    )
