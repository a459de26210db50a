"""Session settings shared by the jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "firmlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    On a cluster, leave ``master`` unset so the launcher decides. ``shuffle_partitions`` is the upper bound
    adaptive execution coalesces down from; size it so one partition of the largest shuffle fits an
    executor core's memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",  # looking up the caller of every expression is slow
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20,
           shuffled_share: float = 0.25) -> dict[str, str]:
    """Shuffle and scan settings for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Scans split files into partitions of about ``target_partition_bytes``. Jobs shuffle only the columns
    and rows they keep, so shuffles start with enough partitions for ``shuffled_share`` of the input at that
    size (at least two waves of tasks); adaptive execution coalesces small partitions and splits skewed
    ones at run time. Starting far higher would multiply shuffle blocks (map tasks x partitions)."""
    partitions = max(2 * total_cores, -(-int(input_bytes * shuffled_share) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a job that reads it many times.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are written there and the lineage is
    cut, so a lost executor re-reads them instead of recomputing the inputs. Without one they are kept in
    executor memory, spilling to disk, and recomputed from lineage if an executor is lost."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
