"""Base classes for estimators and models, and persistence for fitted models.

These extend the ``pyspark.ml`` base classes, so they can be used as ``Pipeline`` stages
and a fitted pipeline can be saved. Their parameters are plain dataclass fields.
"""

from __future__ import annotations

import dataclasses
import importlib
import inspect
import json
from collections.abc import Callable
from datetime import datetime
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import files

STATE_FILE = "state.json"
_SAVEABLE_CLASSES: dict[tuple[str, str], type] = {}


def saveable(cls: type) -> type:
    """Register a dataclass for model serialization. Only registered classes are instantiated on load."""
    _SAVEABLE_CLASSES[cls.__module__, cls.__name__] = cls
    return cls


class Learner(Estimator):
    """Base class for estimators defined as dataclasses."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Model, MLWritable, MLReadable):
    """Base class for models defined as dataclasses of plain values, arrays, DataFrames and other models."""

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        saveable(cls)

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        """Return the writer used by ``save(path)``, which stores the state as JSON and any DataFrames as Parquet."""
        return _ModelWriter(self)

    @classmethod
    def read(cls, **functions: Callable) -> MLReader:
        """Return the reader used by :meth:`load`."""
        return _ModelReader(cls, functions)

    @classmethod
    def load(cls, path: str, **functions: Callable) -> Self:
        """Load a saved model. Functions are not serialized, so pass them by field name, e.g. ``kernel=my_kernel``."""
        return cls.read(**functions).load(path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a complete model. The state file is written after all its DataFrames."""
        return files.exists(spark, f"{path}/{STATE_FILE}")


class _ModelWriter(MLWriter):
    def __init__(self, model: Fitted) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, artifacts = self.sparkSession, []
        state = json.dumps(_encode(self.model, artifacts))
        for index, artifact in enumerate(artifacts):
            write = (
                artifact.write.parquet
                if isinstance(artifact, DataFrame)
                else artifact.save
            )
            write(f"{path}/part-{index}")
        files.write_text(spark, f"{path}/{STATE_FILE}", state)
        # The pipeline reader uses this metadata to find the class that loads each stage.
        cls = type(self.model)
        metadata = {
            "class": f"{cls.__module__}.{cls.__name__}",
            "uid": self.model.uid,
            "sparkVersion": spark.version,
        }
        files.write_text(spark, f"{path}/metadata/part-00000", json.dumps(metadata))


class _ModelReader(MLReader):
    def __init__(self, kind: type[Fitted], functions: dict[str, Callable]) -> None:
        super().__init__()
        self.kind, self.functions = kind, functions

    def load(self, path: str) -> Fitted:
        model = self._decode(
            json.loads(files.read_text(self.sparkSession, f"{path}/{STATE_FILE}")), path
        )
        if not isinstance(model, self.kind):
            raise TypeError(
                f"{path} holds a {type(model).__name__}, not a {self.kind.__name__}"
            )
        return model

    def _decode(self, state: Any, path: str, field_name: str | None = None) -> Any:
        match state:
            case list():
                return [self._decode(item, path) for item in state]
            case {"dict": items}:
                return dict(self._decode(items, path))
            case {"time": timestamp}:
                return datetime.fromisoformat(timestamp)
            case {"array": values, "dtype": dtype, "shape": shape}:
                return np.array(values, dtype).reshape(shape)
            case {"table": index, "schema": schema}:
                return self.sparkSession.read.schema(schema).parquet(
                    f"{path}/part-{index}"
                )
            case {"mllib": index}:
                return PipelineModel.load(f"{path}/part-{index}")
            case {"function": name}:
                if field_name not in self.functions:
                    raise TypeError(
                        f"The model uses the function {name}; load it with {field_name}={name}"
                    )
                return self.functions[field_name]
            case {"class": [module, name], "fields": fields}:
                return _get_saveable_class(module, name)(
                    **{
                        key: self._decode(value, path, key)
                        for key, value in fields.items()
                    }
                )
        return state


def _encode(value: Any, artifacts: list[DataFrame | PipelineModel]) -> Any:
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, (list, tuple)):
        return [_encode(item, artifacts) for item in value]
    if isinstance(value, dict):
        return {"dict": _encode(list(value.items()), artifacts)}
    if isinstance(value, datetime):
        return {"time": value.isoformat()}
    if isinstance(value, np.ndarray):
        return {
            "array": value.ravel().tolist(),
            "dtype": value.dtype.name,
            "shape": value.shape,
        }
    if isinstance(value, DataFrame):
        artifacts.append(value)
        return {"table": len(artifacts) - 1, "schema": value.schema.toDDL()}
    if isinstance(value, PipelineModel):
        artifacts.append(value)
        return {"mllib": len(artifacts) - 1}
    if (
        class_key := (type(value).__module__, type(value).__name__)
    ) in _SAVEABLE_CLASSES:
        fields = {
            field.name: _encode(getattr(value, field.name), artifacts)
            for field in dataclasses.fields(value)
        }
        return {"class": class_key, "fields": fields}
    if inspect.isfunction(value):
        return {"function": value.__name__}
    raise TypeError(
        f"Cannot save a {type(value).__name__}; make it a dataclass marked @saveable"
    )


def _get_saveable_class(module: str, class_name: str) -> type:
    # A saved model can reference an arbitrary module, so only auto-import modules from this package.
    if module.startswith(f"{__package__}.") and "__" not in module:
        importlib.import_module(module)
    if (module, class_name) not in _SAVEABLE_CLASSES:
        raise TypeError(
            f"The model holds a {class_name}; import {module} before loading it"
        )
    return _SAVEABLE_CLASSES[module, class_name]
