"""Scale the number of shuffle partitions with the input size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. A reading takes about 6 bytes on disk but about 100 in a hash table or sort, so a
default-sized task would need gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame

from wardclock.storage import files

# Session config for the input file bytes per aggregation or sort task. The default is about a million readings.
TASK_BYTES_SETTING = "spark.wardclock.inputBytesPerTask"
DEFAULT_TASK_BYTES = 6 << 20

# Maximum number of files sampled to estimate the input size.
_MAX_SAMPLED_FILES = 64


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the input file sizes of ``dfs``, or return None if the default is enough."""
    spark = dfs[0].sparkSession
    paths = sorted({path for df in dfs for path in df.inputFiles()})
    if not paths:
        return None
    sampled_sizes = [
        files.size(spark, path)
        for path in paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    ]
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_partitions = math.ceil(
        sum(sampled_sizes) / len(sampled_sizes) * len(paths) / task_bytes
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > min_partitions else None


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count with the input size."""
    num_partitions = estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition like ``spread``, but return small inputs unchanged, since the next step shuffles them anyway."""
    num_partitions = estimate_num_partitions(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables without broadcasting, scaling the partition count with their size.

    The result has the partition count that ``spread`` would use, so Spark skips a later ``spread`` on the same keys.
    """
    if not left.isStreaming and (
        num_partitions := estimate_num_partitions(left, right)
    ):
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys, how)
