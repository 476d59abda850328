"""Neural network forward and backward pass as a single SQL aggregation, so executors need no Python workers.

The query defines each unit's activation and error term once, then sums the products that form the gradient. Only the
weights change between passes. They are passed as a single array that the optimizer cannot constant-fold, so every pass
generates the same code, which is compiled only once.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.runtime import scratch_folder

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 50_000, 5_000_000
# Minimise planning overhead: every pass is re-planned and gains nothing from AQE or constraint propagation.
_SESSION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": "100",
    "spark.sql.ansi.enabled": "false",
}


class SqlBackend:
    """Runs training passes on cached rows in a dedicated session, so its config does not affect other queries."""

    def __init__(self, weighted_df: DataFrame):
        """Cache ``weighted_df``, whose columns are the features, the label index and the duplicate count."""
        spark = weighted_df.sparkSession
        path = scratch_folder(weighted_df.sparkSession)
        feature_cols = [f"a0_{i}" for i in range(len(weighted_df.columns) - 2)]
        renamed_df = weighted_df.toDF(*feature_cols, "truth", "copies")
        row_count = weighted_df.count()
        if not row_count:
            raise ValueError("There are no rows to train on.")
        renamed_df.write.parquet(path)
        self._session = spark.newSession()
        for key, value in _SESSION_CONF.items():
            self._session.conf.set(key, value)
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_TASK_ROWS)
        )
        num_partitions = max(2, parallelism, math.ceil(row_count / _MAX_TASK_ROWS))
        df = (
            self._session.read.schema(renamed_df.schema)
            .parquet(path)
            .repartition(num_partitions, *renamed_df.columns)
        )
        self._rows = df.sortWithinPartitions(*renamed_df.columns).cache()
        self._rows.createOrReplaceTempView("counted")

    def release(self) -> None:
        """Unpersist the cached training data."""
        self._rows.unpersist()

    def sums(self, layers: Sequence) -> list:
        """Return the total loss, the number of correct predictions, and the summed gradient for each layer."""
        weights = list(map(np.array, layers))
        literals = ", ".join(
            f"{weight!r}D" for layer in weights for weight in layer.ravel().tolist()
        )
        query = _build_backprop_sql(
            [layer.shape for layer in weights], f"explode(array(array({literals})))"
        )
        ((loss, correct, *flat_gradient),) = self._session.sql(query).collect()
        gradients = np.split(
            np.array(flat_gradient), np.cumsum([layer.size for layer in weights])
        )
        return [
            loss,
            correct,
            *(
                gradient.reshape(layer.shape)
                for gradient, layer in zip(gradients, weights)
            ),
        ]


def _build_backprop_sql(shapes: Sequence[tuple[int, int]], weights_expr: str) -> str:
    """Build the backpropagation query. Unit u of layer d (0 is the input) has activation ``ad_u``, error ``ed_u``."""
    offsets, num_layers = count(), len(shapes)
    weight_refs = [
        [[f"w[{next(offsets)}]" for _ in range(width)] for _ in range(units)]
        for units, width in shapes
    ]
    factors = [
        ["", *(f" * a{depth}_{u}" for u in range(width - 1))]
        for depth, (_, width) in enumerate(shapes)
    ]
    projections = [{"w": weights_expr}]
    for depth, (layer, input_factors) in enumerate(zip(weight_refs, factors), start=1):
        weighted_sums = (
            " + ".join(ref + factor for ref, factor in zip(refs, input_factors))
            for refs in layer
        )
        activation = "1 / (1 + exp(-({})))" if depth < num_layers else "{}"
        projections.append(
            {
                f"a{depth}_{u}": activation.format(expr)
                for u, expr in enumerate(weighted_sums)
            }
        )

    logits = list(projections[-1])
    classes = range(shapes[-1][0])
    max_logit = f"greatest({logits[0]}, {', '.join(logits)})"
    sum_exp = " + ".join(f"p{u}" for u in classes)
    projections.append(
        {"top": max_logit}
        | {f"p{u}": f"exp({logits[u]} - {max_logit})" for u in classes}
    )
    projections.append(
        {
            f"e{num_layers}_{u}": f"(p{u} / ({sum_exp}) - int(truth = {u})) * copies"
            for u in classes
        }
    )
    for depth in reversed(range(1, num_layers)):
        errors, outgoing_weights = projections[-1], list(zip(*weight_refs[depth]))[1:]
        propagated_errors = (
            " + ".join(map("{} * {}".format, errors, refs)) for refs in outgoing_weights
        )
        unit_errors = (
            (f"{depth}_{u}", error) for u, error in enumerate(propagated_errors)
        )
        projections.append(
            {
                f"e{suffix}": f"({error}) * a{suffix} * (1 - a{suffix})"
                for suffix, error in unit_errors
            }
        )

    source = "counted"
    for projection in projections:
        source = f"(SELECT *, {', '.join(f'{expr} AS {alias}' for alias, expr in projection.items())} FROM {source})"
    label_logit = (
        f"CASE truth {' '.join(f'WHEN {u} THEN {logits[u]}' for u in classes)} END"
    )
    predicted_class = (
        f"CASE top {' '.join(f'WHEN {logits[u]} THEN {u}' for u in classes)} END"
    )
    terms = [
        f"(ln({sum_exp}) + (top - {label_logit})) * copies",
        f"if(truth = {predicted_class}, copies, 0)",
    ]
    for depth, ((units, _), input_factors) in enumerate(zip(shapes, factors), start=1):
        terms += [
            f"e{depth}_{u}{factor}" for u in range(units) for factor in input_factors
        ]
    return f"SELECT {', '.join(f'sum({term})' for term in terms)} FROM {source}"
