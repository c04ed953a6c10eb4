"""Materialize intermediate results in the cluster's shared directory rather than on executors."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ardoise.operators.core.sizes import fits_broadcast
from ardoise.settings import get_shared_dir
from ardoise.sources.files import HadoopFileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
# Coalesce datasets up to this fraction of the broadcast threshold (1 MB by default).
_TINY_FRACTION = 0.1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/ardoise-{purpose}-{uuid4().hex}"


class _ScratchDataset(HadoopFileSystem):
    """A DataFrame written to a new scratch directory. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, frame: DataFrame):
        self.folder = new_shared_path(spark, "scratch")
        super().__init__(spark, self.folder)
        frame.write.mode("errorifexists").parquet(self.folder)
        self._reader = spark.read.schema(frame.schema)

    def read(self) -> DataFrame:
        """Read the dataset, and schedule its deletion at scope exit or else application exit."""
        if scope := _scope.get():
            scope.callback(self._system.delete, self._path(self.folder), True)
        else:
            self._system.deleteOnExit(self._path(self.folder))
        df = self._reader.parquet(self.folder)
        # A single partition can be grouped and sorted without a shuffle, saving a job each time.
        return df.coalesce(1) if fits_broadcast(df, _TINY_FRACTION) else df


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once for reuse and truncate its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics
    for join planning. It is read back in ``spark``, which defaults to the DataFrame's session. The
    copy is deleted when the enclosing ``scratch_scope`` exits, or else when the application does.
    """
    return _ScratchDataset(spark or frame.sparkSession, frame).read()


def materialize_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``func(*args)`` and immediately delete the scratch data that ``func`` created."""
    with scratch_scope():
        frame = func(*args)
        dataset = _ScratchDataset(frame.sparkSession, frame)
    return dataset.read()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends, rather than at a later garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit, so that long runs do not accumulate it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
