"""Incomes: predict a person's income from their city, region and country."""

from tablelearn.plans.incomes.averages import (
    income_fallback_rmse,
    income_level_blend,
    income_residuals,
)
from tablelearn.plans.incomes.encoding import (
    income_level_summary,
    income_out_of_fold_encoding,
    income_sparse_matrix,
    income_target_encoding,
)
from tablelearn.plans.incomes.geography import (
    expand_city_samples,
    flatten_income_hierarchy,
    income_folds,
    incomes_known_city,
    incomes_unseen_city,
    publish_income_files,
)

__all__ = [
    "expand_city_samples",
    "flatten_income_hierarchy",
    "income_fallback_rmse",
    "income_folds",
    "income_level_blend",
    "income_level_summary",
    "income_out_of_fold_encoding",
    "income_residuals",
    "income_sparse_matrix",
    "income_target_encoding",
    "incomes_known_city",
    "incomes_unseen_city",
    "publish_income_files",
]
