"""Darts: predict which competitor threw a dart from its landing coordinates."""

from tablelearn.plans.darts.linear import (
    darts_logistic_one_vs_rest,
    darts_svm_crammer_singer,
    darts_svm_grid_search,
    darts_svm_hinge,
    darts_svm_squared_hinge,
)
from tablelearn.plans.darts.neighbours import (
    darts_knn_classify,
    darts_knn_grid_search,
    darts_knn_out_of_fold,
)
from tablelearn.plans.darts.new_throws import score_new_throws
from tablelearn.plans.darts.stacking import (
    classify_darts_stacked,
    darts_meta_features,
    darts_meta_grid_search,
)

__all__ = [
    "classify_darts_stacked",
    "darts_knn_classify",
    "darts_knn_grid_search",
    "darts_knn_out_of_fold",
    "darts_logistic_one_vs_rest",
    "darts_meta_features",
    "darts_meta_grid_search",
    "darts_svm_crammer_singer",
    "darts_svm_grid_search",
    "darts_svm_hinge",
    "darts_svm_squared_hinge",
    "score_new_throws",
]
