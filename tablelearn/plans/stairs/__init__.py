"""Stair pattern classification for 2x2 greyscale images."""

from tablelearn.plans.stairs.evaluation import (
    approx_roc_auc,
    stairs_confusion_matrix,
    stairs_cross_entropy,
    stairs_model_accuracy,
    stairs_roc_curve,
)
from tablelearn.plans.stairs.images import (
    order_score_labels,
    publish_stair_files,
    unpivot_pixels,
)
from tablelearn.plans.stairs.scoring import (
    score_stairs_networks,
    score_stairs_perceptrons,
    sigmoid_curve_counts,
    stairs_softmax_forward,
    stairs_what_if,
)
from tablelearn.plans.stairs.training import (
    classify_stairs_network,
    stairs_gradient_step,
    stairs_training_history,
)

__all__ = [
    "approx_roc_auc",
    "classify_stairs_network",
    "order_score_labels",
    "publish_stair_files",
    "score_stairs_networks",
    "score_stairs_perceptrons",
    "sigmoid_curve_counts",
    "stairs_confusion_matrix",
    "stairs_cross_entropy",
    "stairs_gradient_step",
    "stairs_model_accuracy",
    "stairs_roc_curve",
    "stairs_softmax_forward",
    "stairs_training_history",
    "stairs_what_if",
    "unpivot_pixels",
]
