"""Per-worker caching of bounded-size models that every task needs."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PerWorker[T]:
    """Broadcast a factory function that each Python worker calls once, caching the result."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        # A plain broadcast pickles classes by reference, and executors may not be able to import them.
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]
