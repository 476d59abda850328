"""Bernoulli naive Bayes backed by a DataFrame of term counts.

A document's score is the score of an empty document plus a weight for each term it contains. This accounts for
absent terms without enumerating them, so the cost is linear in the size of the text and of the vocabulary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, columns, integer_array
from tablelearn.functions.numeric import argmax_label
from tablelearn.models.persistence import saveable
from tablelearn.operators.encoding import MAX_CLASSES
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.probabilities import softmax
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.runtime import collect_bounded, materialize

_NO_FOLD = 0
_TIE_MARGIN = 1e-10
# Decimal sums are exact, so a sum over the vocabulary does not depend on the order of its terms.
_EXACT_SUM_TYPE = "decimal(28,18)"


@saveable("naive Bayes model")
@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes counts over all labelled documents (``left_out`` 0), or with each fold held out in turn.

    Attributes:
        sizes: Document counts per category, keyed by ``left_out``.
        term_counts: One row per ``left_out`` and ``term``. The ``documents`` array holds the term's document
            frequency in each category.
    """

    categories: Sequence[str]
    sizes: dict[int, list[int]]
    term_counts: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, terms_col: str, label_col: str, num_folds: int = 0
    ) -> Self:
        """Count terms by category. Unlabelled documents only contribute to the vocabulary.

        If ``num_folds`` is set, documents need a ``fold`` from 1 to ``num_folds``, and one model is fitted per
        held-out fold.
        """
        documents = documents.select(
            (F.col("fold") if num_folds else F.lit(1)).alias("fold"),
            column(label_col).alias("category"),
            column(terms_col),
        )
        fold_counts = (
            documents.filter(F.col("category").isNotNull())
            .groupBy("fold", "category")
            .count()
        )
        fold_counts = collect_bounded(
            fold_counts, MAX_CLASSES * max(num_folds, 1), "categories"
        )
        categories = sorted({row.category for row in fold_counts})
        held_out_folds = range(1, num_folds + 1) if num_folds else [_NO_FOLD]

        def count_documents(left_out: int, category: str) -> int:
            return sum(
                count
                for fold, name, count in fold_counts
                if name == category and fold != left_out
            )

        def count_term_documents(left_out: int) -> Column:
            counts = [
                F.count_if((F.col("category") == name) & (F.col("fold") != left_out))
                for name in categories
            ]
            return F.struct(
                F.lit(left_out).alias("left_out"),
                F.array(*counts).cast("array<bigint>").alias("documents"),
            )

        term_counts = (
            _explode_distinct_terms(documents, terms_col)
            .dropna(subset="term")
            .groupBy("term")
            .agg(F.array(*map(count_term_documents, held_out_folds)).alias("models"))
            .select("term", F.inline("models"))
        )
        sizes = {
            left_out: [count_documents(left_out, category) for category in categories]
            for left_out in held_out_folds
        }
        return cls(categories, sizes, materialize(term_counts))

    def likelihoods(self, alpha: float) -> DataFrame:
        """Return the counts, ``prior`` and smoothed ``likelihood`` for each ``category`` and ``term``."""
        sizes = self.sizes[_NO_FOLD]
        category_idx = F.col("position")
        size = integer_array(sizes)[category_idx]
        return self.term_counts.select(
            "term", F.posexplode("documents").alias("position", "term_documents")
        ).select(
            F.lit(list(self.categories))
            .cast("array<string>")[category_idx]
            .alias("category"),
            "term",
            size.alias("category_documents"),
            "term_documents",
            F.try_divide(size, F.lit(sum(sizes))).alias("prior"),
            ((F.col("term_documents") + alpha) / (size + 2 * alpha)).alias(
                "likelihood"
            ),
        )

    def predict(
        self,
        documents: DataFrame,
        keys: Sequence[str],
        terms_col: str,
        alphas: Sequence[float],
    ) -> DataFrame:
        """Return the ``posterior`` array and ``predicted`` category for each document and smoothing ``alpha``.

        ``keys`` are the columns to keep and must uniquely identify a document. Unknown terms are ignored. When
        fitted with folds, each document is scored by the model that held out its ``fold``.
        """
        category_indices = range(len(self.categories))
        score_cols = {
            (alpha, i): f"_score_{alpha_idx}_{i}"
            for alpha_idx, alpha in enumerate(alphas)
            for i in category_indices
        }
        weights = self.term_counts.select(
            "left_out",
            "term",
            *[self._term_weight(*key).alias(name) for key, name in score_cols.items()],
        )
        left_out = F.lit(_NO_FOLD) if _NO_FOLD in self.sizes else F.col("fold")
        doc_terms = _explode_distinct_terms(
            documents.select(
                *columns(keys), left_out.alias("left_out"), column(terms_col)
            ),
            terms_col,
        )
        base_scores = self._empty_scores(list(score_cols))
        totals = (
            lookup_join(doc_terms, weights, ["left_out", "term"])
            .groupBy(*columns(keys), "left_out")
            .agg(
                F.count("*"),
                *[
                    F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                    for name in score_cols.values()
                ],
            )
        )
        scores_by_alpha = {
            alpha: F.array(
                *[
                    base_scores[alpha, i] + F.col(score_cols[alpha, i])
                    for i in category_indices
                ]
            )
            for alpha in alphas
        }
        scored = unpivot_measures(
            totals, scores_by_alpha, "alpha", "posterior", keep=keys
        )
        category_scores = [F.col("posterior")[i] for i in category_indices]
        predicted = argmax_label(category_scores, self.categories)
        return softmax(scored, category_scores, "posterior", _TIE_MARGIN).withColumn(
            "predicted", predicted
        )

    def _size(self, category_idx: int) -> Column:
        return _get_fold_value(
            {
                left_out: float(sizes[category_idx])
                for left_out, sizes in self.sizes.items()
            }
        )

    def _term_weight(self, alpha: float, category_idx: int) -> Column:
        """Return a term's log odds in a category. Uses counts because a tiny alpha is lost to rounding in 1 - p."""
        doc_freq = F.col("documents")[category_idx]
        return F.log((doc_freq + alpha) / (self._size(category_idx) - doc_freq + alpha))

    def _empty_scores(
        self, score_keys: Sequence[tuple[float, int]]
    ) -> dict[tuple[float, int], Column]:
        """Return the log prior plus the log likelihood of an empty document, for each alpha and category."""
        log_absent_probs = [
            F.log(
                (self._size(i) - F.col("documents")[i] + alpha)
                / (self._size(i) + 2 * alpha)
            ).cast(_EXACT_SUM_TYPE)
            for alpha, i in score_keys
        ]
        totals = self.term_counts.groupBy("left_out").agg(
            F.count("*"), *map(F.sum, log_absent_probs)
        )
        sums = {left_out: values for left_out, _, *values in totals.collect()}

        def compute_score(
            left_out: int, key_idx: int, category_idx: int
        ) -> float | None:
            """Return the base score, or None for a category unseen in training so that it is never predicted."""
            sizes = self.sizes[left_out]
            if not sizes[category_idx]:
                return None
            return math.log(sizes[category_idx] / sum(sizes)) + (
                float(sums[left_out][key_idx]) if sums else 0.0
            )

        return {
            (alpha, i): _get_fold_value(
                {
                    left_out: compute_score(left_out, key_idx, i)
                    for left_out in self.sizes
                }
            )
            for key_idx, (alpha, i) in enumerate(score_keys)
        }


def _explode_distinct_terms(documents: DataFrame, terms_col: str) -> DataFrame:
    """Explode to one row per document and distinct ``term``. An empty document keeps one row with a null term."""
    return documents.withColumn(
        "term", F.explode_outer(F.array_distinct(column(terms_col)))
    ).drop(terms_col)


def _get_fold_value(values: dict[int, float | None]) -> Column:
    fold_values = F.lit(
        [values.get(left_out) for left_out in range(max(values) + 1)]
    ).cast("array<double>")
    return F.get(fold_values, F.col("left_out"))
