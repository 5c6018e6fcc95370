"""Persistence for fitted models and indexes, so they can be applied to other corpora.

A model is stored as a single-row Parquet table on any file system that Spark supports. It contains
only numbers and strings, so loading it does not execute code.
"""

from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.folders import Folder

_PARAMETERS = "parameters"
_SQL_TYPES = {
    int: "bigint",
    np.ndarray: "binary",
    Sequence[bytes]: "array<binary>",
    Sequence[str]: "array<string>",
}


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a `ChainModel`, `LanguageModel`, `QualityModel` or `VectorIndex` to a new directory.

    Index entries are written by the executors as a separate table.
    """
    model_type = type(model)
    for name in _tables(model_type):
        getattr(model, name).write.parquet(f"{path}/{name}")
    params_df = spark.createDataFrame(
        [_serialise_value(model_type, model)], _sql_type(model_type)
    )
    params_df.coalesce(1).write.parquet(f"{path}/{_PARAMETERS}")


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether `save_model` has completed for `path`."""
    return bool(Folder(spark, path).files(f"{_PARAMETERS}/*.parquet"))


def load_model[Model](spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Load a model of class `kind` from `path`."""
    params_df = spark.read.parquet(f"{path}/{_PARAMETERS}")
    if params_df.schema.simpleString() != _sql_type(kind):
        raise ValueError(f"{path} holds no {kind.__name__}")
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in _tables(kind)}
    return _deserialise_value(kind, params_df.first(), **tables)


def _tables(kind: type) -> list[str]:
    return [field.name for field in fields(kind) if field.type is DataFrame]


def _parts(kind: type) -> list[tuple[str, type]]:
    return [
        (field.name, field.type)
        for field in fields(kind)
        if field.type is not DataFrame
    ]


def _sql_type(kind: type) -> str:
    if is_dataclass(kind):
        columns = ",".join(
            f"{name}:{_sql_type(field_type)}" for name, field_type in _parts(kind)
        )
        return f"struct<{columns}>"
    return _SQL_TYPES[kind]


def _serialise_value(kind: type, value: Any) -> Any:
    if is_dataclass(kind):
        return tuple(
            _serialise_value(field_type, getattr(value, name))
            for name, field_type in _parts(kind)
        )
    if kind is np.ndarray:
        buffer = BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return buffer.getvalue()
    return value


def _deserialise_value(kind: type, serialised: Any, **tables: DataFrame) -> Any:
    if is_dataclass(kind):
        field_values = {
            name: _deserialise_value(field_type, serialised[name])
            for name, field_type in _parts(kind)
        }
        return kind(**field_values, **tables)
    return (
        np.load(BytesIO(serialised), allow_pickle=False)
        if kind is np.ndarray
        else serialised
    )
