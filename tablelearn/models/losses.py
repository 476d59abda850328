"""Linear classifier losses and their derivatives, summed over the rows of one class and vectorised across fits.

Each public function returns one row per fit, containing the flattened, concatenated fields of ``newton.LossSums``.
"""

import numpy as np

# The first three losses are one-vs-rest; the last fits all classes jointly.
LOGISTIC, HINGE, SQUARED_HINGE, CRAMMER_SINGER = LOSSES = (
    "logistic",
    "hinge",
    "squared_hinge",
    "crammer_singer",
)

# Terms beyond this exponent are negligible, and clipping them avoids slow subnormal arithmetic.
_MAX_EXPONENT = 100


def binary_sums(
    loss: str,
    inputs: np.ndarray,
    sign: np.ndarray,
    weights: np.ndarray,
    smoothing: np.ndarray,
) -> np.ndarray:
    """Compute one-vs-rest loss sums. ``sign`` is 1 for fits where the rows are in the positive class, otherwise -1."""
    margin = (sign[:, None] * weights) @ inputs.T
    if loss == SQUARED_HINGE:
        slack = np.maximum(1 - margin, 0)
        smooth_loss = (slack**2).sum(axis=1)
        slope = 2 * slack
        curvature = 2.0 * (slack > 0)
    elif loss == LOGISTIC:
        smooth_loss, slope, curvature = _softplus(-margin, np.ones(len(weights)))
    else:
        smooth_loss, slope, curvature = _softplus(1 - margin, smoothing)

    exact_loss = smooth_loss
    gap = np.zeros(len(weights))
    if loss == HINGE:
        exact_loss = np.maximum(1 - margin, 0).sum(axis=1)
        gap = exact_loss - (slope * (1 - margin)).sum(axis=1)
    return np.column_stack(
        [
            smooth_loss,
            exact_loss,
            gap,
            -sign[:, None] * (slope @ inputs),
            curvature @ _outer_products(inputs),
        ]
    )


def joint_sums(
    inputs: np.ndarray, true_class: int, weights: np.ndarray, smoothing: np.ndarray
) -> np.ndarray:
    """Compute Crammer-Singer loss sums, smoothing the maximum over classes with log-sum-exp."""
    num_fits, (num_rows, dim) = len(weights), inputs.shape
    scores = (weights.reshape(-1, dim) @ inputs.T).reshape(num_fits, -1, num_rows)
    num_classes = scores.shape[1]
    identity = np.eye(num_classes)[:, :, None]
    violation = scores - scores[:, true_class, None] + 1 - identity[true_class]
    max_violation = violation.max(axis=1, keepdims=True)
    exp_terms = np.exp(
        np.maximum(
            (violation - max_violation) / smoothing[:, None, None], -_MAX_EXPONENT
        )
    )
    exp_sum = exp_terms.sum(axis=1, keepdims=True)
    probs = exp_terms / exp_sum

    exact_loss = max_violation.sum(axis=(1, 2))
    smooth_loss = exact_loss + smoothing * np.log(exp_sum).sum(axis=(1, 2))
    gap = exact_loss - (probs * violation).sum(axis=(1, 2))
    gradient = ((probs - identity[true_class]) @ inputs).reshape(num_fits, -1)
    curvature = (probs[:, :, None] * (identity - probs[:, None])).reshape(-1, num_rows)
    hessian = (
        (curvature @ _outer_products(inputs))
        .reshape(num_fits, num_classes, num_classes, dim, dim)
        .swapaxes(2, 3)
    )
    return np.column_stack(
        [
            smooth_loss,
            exact_loss,
            gap,
            gradient,
            hessian.reshape(num_fits, -1) / smoothing[:, None],
        ]
    )


def _softplus(
    x: np.ndarray, smoothing: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row sums of ``smoothing * log(1 + exp(x / smoothing))`` and its first two element-wise derivatives."""
    odds = np.exp(-np.minimum(np.abs(x) / smoothing[:, None], _MAX_EXPONENT))
    tail_prob = odds / (1 + odds)
    value = np.maximum(x, 0).sum(axis=1) + smoothing * np.log1p(odds).sum(axis=1)
    return (
        value,
        np.where(x > 0, 1 - tail_prob, tail_prob),
        tail_prob * (1 - tail_prob) / smoothing[:, None],
    )


def _outer_products(inputs: np.ndarray) -> np.ndarray:
    return (inputs[:, :, None] * inputs[:, None, :]).reshape(len(inputs), -1)
