"""Numeric column expressions shared by features and models."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input. Spark orders NaN above infinity."""
    return (column(value) > -math.inf) & (column(value) < math.inf)


def all_finite(values: Sequence[ColumnOrName]) -> Column:
    """Return whether all values are finite."""
    return reduce(and_, map(is_finite, values), F.lit(True))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def weighted_sum(
    inputs: Sequence[ColumnOrName], weights: Sequence[float], bias: float = 0
) -> Column:
    """Compute the weighted sum of the inputs from left to right, then add the bias."""
    products = [
        value * weight for value, weight in zip(columns(inputs), weights, strict=True)
    ]
    return reduce(add, [*products, F.lit(bias)])


def mean_outer_product(
    left: Sequence[ColumnOrName], right: Sequence[ColumnOrName]
) -> Column:
    """Aggregate rows into a nested array whose element ``[i][j]`` is the mean of ``left[i] * right[j]``."""
    return F.array(
        *[F.array(*[F.avg(x * y) for y in columns(right)]) for x in columns(left)]
    )


def logistic(
    x: ColumnOrName, height: float = 1.0, slope: float = 1.0, offset: float = 0.0
) -> Column:
    """Evaluate the logistic function. The defaults give the standard sigmoid."""
    return height / (1 + F.exp(-slope * (column(x) - offset)))


def log_loss(logit: ColumnOrName, is_positive: ColumnOrName) -> Column:
    """Compute the true class's negative log-likelihood, which stays finite even if its probability would underflow."""
    neg_margin = F.when(column(is_positive), -column(logit)).when(
        ~column(is_positive), column(logit)
    )
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def argmax_label(scores: Sequence[ColumnOrName], labels: Sequence) -> Column:
    """Return the label with the highest score, ignoring null scores. Ties resolve to the first label."""
    if not labels:
        return F.lit(None).cast("string")
    score_array = F.array(*columns(scores))
    position = F.array_position(score_array, F.array_max(score_array)).cast("int")
    return F.get(F.lit(list(labels)), position - 1)


def radial_distance(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Euclidean distance from the origin."""
    return F.hypot(column(x), column(y))


def polar_angle(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the counter-clockwise angle from the positive x axis in radians, in (-pi, pi]. The origin maps to 0."""
    # Adding zero normalizes -0.0 to 0.0; otherwise atan2 would place it on the other side of the axis.
    angle = F.atan2(column(y) + 0.0, column(x) + 0.0)
    return F.when(angle == -math.pi, math.pi).otherwise(angle)


def from_polar(radius: ColumnOrName, angle: ColumnOrName) -> tuple[Column, Column]:
    """Convert polar coordinates to Cartesian ``(x, y)`` coordinates."""
    return column(radius) * F.cos(column(angle)), column(radius) * F.sin(column(angle))


def clamp(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clamped = column(value)
    if lower is not None:
        clamped = F.greatest(clamped, F.lit(lower))
    if upper is not None:
        clamped = F.least(clamped, F.lit(upper))
    return F.when(column(value).isNotNull(), clamped)
