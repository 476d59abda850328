"""Save and load fitted models and encoders, so they can be used for scoring without the training data.

A saved model is a directory with its tables in Parquet and everything else in ``model.json``, which uses Python's
non-standard ``Infinity`` literal. Classes are stored under the names registered with :func:`saveable`, so they can be
moved or renamed, and loading only instantiates registered classes.
"""

import dataclasses
import json
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.runtime import (
    MaterializedTable,
    run_concurrently,
    within_broadcast_limit,
)
from tablelearn.sources.filesystem import read_text, write_text
from tablelearn.sources.outputs import Run, publish

FORMAT_VERSION = 1
_METADATA_FILE = "model.json"
_CLASS_REGISTRY: dict[str, type] = {}


def saveable(name: str) -> Callable[[type], type]:
    """Register a dataclass for serialization. ``name`` is stored in saved models and must never change."""

    def register(cls: type) -> type:
        _CLASS_REGISTRY[name] = cls
        return cls

    return register


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to a new directory at ``path``."""
    tables = {}
    class_names = {cls: name for name, cls in _CLASS_REGISTRY.items()}

    def serialize(value: Any) -> Any:
        if type(value) in class_names:
            fields = {
                field.name: serialize(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"class": class_names[type(value)], "fields": fields}
        if isinstance(value, DataFrame):
            tables[name := f"table_{len(tables)}"] = value
            return {"table": name, "schema": value.schema.jsonValue()}
        if isinstance(value, MaterializedTable):
            return {
                "stored": serialize(value.rows),
                "rows": value.size,
                "bytes": value.size_bytes,
            }
        if isinstance(value, np.ndarray):
            return {
                "array": value.ravel().tolist(),
                "type": value.dtype.name,
                "shape": value.shape,
            }
        if isinstance(value, Mapping):
            return {"pairs": [[key, serialize(item)] for key, item in value.items()]}
        return list(map(serialize, value)) if isinstance(value, list | tuple) else value

    metadata_json = json.dumps({"format": FORMAT_VERSION, "model": serialize(model)})
    Run(spark, path).tables(**tables)
    write_text(spark, f"{path}/{_METADATA_FILE}", metadata_json)


def publish_with_models(
    run: Run, models: Mapping[str, object], **tables: Any
) -> dict[str, DataFrame]:
    """Return ``run.tables(**tables)``, concurrently saving each model under its name in the run directory."""
    save_tasks = [
        partial(save_model, run.spark, model, f"{run.folder}/{name}")
        for name, model in models.items()
    ]
    return run_concurrently(run.spark, partial(run.tables, **tables), *save_tasks)[0]


def publish_models(
    spark: SparkSession, output_dir: str, **fit_fns: Callable[[], object]
) -> dict[str, str]:
    """Fit models concurrently, publish each under its name in a single run, and return their paths."""
    with publish(spark, output_dir) as run:
        model_paths = {name: f"{run.folder}/{name}" for name in fit_fns}

        def fit_and_save(name: str) -> None:
            save_model(spark, fit_fns[name](), model_paths[name])

        run_concurrently(spark, *[partial(fit_and_save, name) for name in fit_fns])
    return model_paths


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by :func:`save_model`. The module that defines its class must already be imported."""

    def deserialize(value: Any) -> Any:
        match value:
            case {"class": name, "fields": fields}:
                if name not in _CLASS_REGISTRY:
                    raise ValueError(
                        f"{path} holds a {name}. Import the module that defines it first."
                    )
                return _CLASS_REGISTRY[name](
                    **{field: deserialize(item) for field, item in fields.items()}
                )
            case {"table": name, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{path}/{name}.parquet"
                )
            case {"stored": table, "rows": num_rows, "bytes": nbytes}:
                return MaterializedTable(
                    deserialize(table),
                    num_rows,
                    nbytes,
                    within_broadcast_limit(spark, nbytes),
                )
            case {"array": elements, "type": dtype, "shape": shape}:
                return np.array(elements, dtype).reshape(shape)
            case {"pairs": pairs}:
                return {key: deserialize(item) for key, item in pairs}
        return list(map(deserialize, value)) if isinstance(value, list) else value

    metadata = json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
    if metadata["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} is in format {metadata['format']}, but this version reads {FORMAT_VERSION}."
        )
    return deserialize(metadata["model"])
