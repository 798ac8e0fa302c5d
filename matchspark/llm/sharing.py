"""Broadcast an object of bounded size to each Python worker once."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even on workers where this package is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object. Each worker caches its copy, so mutations persist across tasks on that worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
