"""Text classification of job titles."""

from tablelearn.plans.titles.categories import (
    classify_job_titles,
    classify_job_titles_whitespace,
    title_smoothing_search,
    title_term_likelihoods,
)
from tablelearn.plans.titles.holdout import slice_titles_by_position
from tablelearn.plans.titles.terms import title_term_matrix, title_vocabulary

__all__ = [
    "classify_job_titles",
    "classify_job_titles_whitespace",
    "slice_titles_by_position",
    "title_smoothing_search",
    "title_term_likelihoods",
    "title_term_matrix",
    "title_vocabulary",
]
