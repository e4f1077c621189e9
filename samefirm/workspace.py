"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from samefirm.filesystem import matching_paths, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "samefirm.scratch.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A cluster must name the folder. Only a single-machine session falls back on a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not root and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="samefirm-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or get_shared_dir(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the context. For long-running jobs."""
    sc = spark.sparkContext
    original_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, original_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use for results that are read back in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This costs slightly more than a checkpoint, but enables column pruning and row group skipping,
    and lets the optimizer plan joins from the table's actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_split(
    df: DataFrame, condition: Column, label: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialize`, but return two tables: where ``condition`` is true, and false."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.withColumn("meets", condition).write.partitionBy("meets").parquet(path)

    def read_partition(value: str) -> DataFrame:
        partition_paths = matching_paths(spark, f"{path}/meets={value}")
        return spark.read.schema(df.schema).parquet(*partition_paths)

    return read_partition("true"), read_partition("false")
