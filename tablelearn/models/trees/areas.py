"""Exact ROC AUC for boosted models, computed from the scores already stored in the training blocks.

Scores are range-partitioned so that each range has a similar number of distinct values. Each block counts positives
and negatives per distinct score, Spark shuffles those counts by range, and each task counts the concordant pairs within
its range. Pairs across ranges are derived from the range totals. Sampling only determines the range boundaries, which
never affect the AUC.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from tablelearn.models.arrays import narrowed
from tablelearn.models.blocks import Blocks
from tablelearn.models.trees.gradients import LOGISTIC, Block, prediction
from tablelearn.models.trees.nodes import scramble

_SAMPLE_PER_RANGE = 64

# A model index, and whether to evaluate it on its training rows (True) or its held-out rows (False).
Curve = tuple[int, bool]


def compute_roc_auc(blocks: Blocks, curves: Sequence[Curve]) -> np.ndarray:
    """Return the AUC of each curve, counting ties as half, or NaN if its rows do not contain both classes."""
    (sample,) = blocks.aggregate(
        _sample_scores, _SAMPLE_PER_RANGE * blocks.tasks, _merge_samples
    )
    boundaries = np.unique(
        np.quantile(sample, np.arange(1, blocks.tasks) / blocks.tasks)
    )
    range_totals = blocks.exchange(
        _counts_by_range,
        (curves, boundaries),
        _count_concordant_pairs,
        len(boundaries) + 1,
    )
    positives, negatives, concordant_pairs = np.array(range_totals, float).T
    concordant_pairs += positives * (negatives.cumsum(axis=1) - negatives)
    total_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
    return concordant_pairs.sum(axis=1) / np.where(total_pairs > 0, total_pairs, np.nan)


def _sample_scores(block: Block, size: int) -> list[np.ndarray]:
    return [
        prediction(
            LOGISTIC, block.margins.ravel()[:: max(1, block.margins.size // size)]
        )
    ]


def _merge_samples(
    samples: Sequence[Sequence[np.ndarray]], size: int
) -> list[np.ndarray]:
    distinct_scores = np.unique(np.concatenate([scores for (scores,) in samples]))
    return [
        distinct_scores[np.argsort(scramble(distinct_scores.view(np.uint64), 0))[:size]]
    ]


def _counts_by_range(
    block: Block, request: tuple[Sequence[Curve], np.ndarray]
) -> Iterable[tuple[int, tuple]]:
    """Return each range's index with its distinct scores and their positive and negative counts, per curve."""
    (curves, boundaries), positives, counts_by_curve = request, block.target_sums[0], []
    for model_idx, is_train in curves:
        row_idx = np.flatnonzero(block.is_fitted[model_idx] == is_train)
        predictions = prediction(LOGISTIC, block.margins[model_idx, 0, row_idx])
        scores, *counts = _aggregate_by_score(
            predictions, positives[row_idx], block.rows[row_idx] - positives[row_idx]
        )
        split_idx = scores.searchsorted(boundaries)
        counts_by_curve.append(
            zip(
                *(
                    np.split(field, split_idx)
                    for field in (scores, *map(narrowed, counts))
                )
            )
        )
    return enumerate(zip(*counts_by_curve))


def _count_concordant_pairs(pieces: Sequence[tuple], _request: tuple) -> list[tuple]:
    """Count the positives, negatives and concordant pairs (ties count as half) in one range, per curve."""
    counts = (
        _aggregate_by_score(*map(np.concatenate, zip(*curve_counts)))
        for curve_counts in zip(*pieces)
    )
    return [
        (pos.sum(), neg.sum(), pos @ (neg.cumsum() - neg / 2)) for _, pos, neg in counts
    ]


def _aggregate_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    distinct_scores, group_idx = np.unique(scores, return_inverse=True)
    return (
        distinct_scores,
        np.bincount(group_idx, positives),
        np.bincount(group_idx, negatives),
    )
