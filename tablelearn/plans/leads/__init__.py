"""Sales lead scoring and call prioritisation."""

from tablelearn.plans.leads.calls import apply_call_outcomes, daily_call_lists
from tablelearn.plans.leads.encoding import (
    area_code_indicators,
    lead_feature_vectors,
    lead_level_dictionary,
    lead_sparse_matrix,
    lump_business_types,
)
from tablelearn.plans.leads.features import lead_feature_table
from tablelearn.plans.leads.profile import (
    approx_score_cutoffs,
    decision_maker_leads,
    lead_feature_auc,
    lead_hit_ratios,
    lead_level_coverage,
    lead_partial_auc,
    rank_leads_by_likes,
)

__all__ = [
    "apply_call_outcomes",
    "approx_score_cutoffs",
    "area_code_indicators",
    "daily_call_lists",
    "decision_maker_leads",
    "lead_feature_auc",
    "lead_feature_table",
    "lead_feature_vectors",
    "lead_hit_ratios",
    "lead_level_coverage",
    "lead_level_dictionary",
    "lead_partial_auc",
    "lead_sparse_matrix",
    "lump_business_types",
    "rank_leads_by_likes",
]
