"""Job title classification with Bernoulli naive Bayes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import WHITESPACE_TERMS, WORD_TERMS
from tablelearn.models.naive_bayes import NaiveBayes
from tablelearn.models.selection import FoldCount, GridSearch
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.probabilities import probability_rows
from tablelearn.operators.sampling import fold_from_key
from tablelearn.plans.titles.terms import read_titles, build_vocabulary_and_matrix
from tablelearn.runtime import materialize
from tablelearn.sources.outputs import publish

# Near-zero smoothing, where a single unseen term rules out a category, and Laplace smoothing.
ALPHAS = (1e-9, 1.0)
LAPLACE = 1.0
FOLDS = 5


def classify_job_titles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pattern: str = WORD_TERMS,
) -> DataFrame:
    """Predict category probabilities for each unlabelled title, with near-zero and Laplace smoothing.

    Publishes the ``probabilities``, along with the ``vocabulary`` and ``term_counts`` of all titles.
    """
    titles = materialize(read_titles(spark, input_dir, pattern))
    model = NaiveBayes.fit(titles, "terms", "job_category")
    scored = model.predict(
        titles.filter(F.col("job_category").isNull()), ["title_id"], "terms", ALPHAS
    )
    scored = scored.select("alpha", "title_id", "posterior")
    probabilities = probability_rows(scored, "posterior", model.categories, "category")
    vocabulary, matrix = build_vocabulary_and_matrix(titles)
    with publish(spark, output_dir) as run:
        return run.tables(
            probabilities=probabilities, vocabulary=vocabulary, term_counts=matrix
        )["probabilities"]


def classify_job_titles_whitespace(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`classify_job_titles` with whitespace tokenization, which keeps punctuation in the terms."""
    return classify_job_titles(spark, input_dir, output_dir, WHITESPACE_TERMS)


def title_term_likelihoods(
    spark: SparkSession, input_dir: str, alpha: float = LAPLACE
) -> DataFrame:
    """Return the fitted model as a table of category priors and per-category term likelihoods."""
    likelihoods = NaiveBayes.fit(
        read_titles(spark, input_dir), "terms", "job_category"
    ).likelihoods(alpha)
    return likelihoods.withColumnsRenamed(
        {"category_documents": "category_titles", "term_documents": "term_titles"}
    )


def title_smoothing_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-validate both smoothing values and return per-fold accuracy, with the best value flagged."""
    titles = materialize(
        read_titles(spark, input_dir).withColumn(
            "fold", fold_from_key("title_id", FOLDS)
        )
    )
    models = NaiveBayes.fit(titles, "terms", "job_category", FOLDS)
    scored = models.predict(
        titles.dropna(subset="job_category"),
        ["title_id", "fold", "job_category"],
        "terms",
        ALPHAS,
    )
    fold_metrics = accuracy(
        scored, "job_category", "predicted", by=["alpha", "fold"]
    ).collect()
    counts = {
        alpha_index: [
            FoldCount(row.fold, row.samples, row.correct)
            for row in fold_metrics
            if row.alpha == alpha
        ]
        for alpha_index, alpha in enumerate(ALPHAS, start=1)
    }
    results = (
        GridSearch(counts, tolerance=1e-12)
        .fold_table(spark, "alpha")
        .withColumnRenamed("samples", "titles")
    )
    return results.withColumn(
        "alpha", F.element_at(F.lit(list(ALPHAS)), F.col("alpha"))
    )
