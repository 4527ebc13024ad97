"""Helpers for broadcasting small models to executors."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` along with its class, so that executors do not need this package installed.

    Python workers reuse broadcast values across tasks, so any state the model caches is reused too.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
