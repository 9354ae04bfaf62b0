"""Recommended Spark configuration for the jobs, and a helper to run actions concurrently.

The library never modifies the caller's session configuration. The CLI creates its own session with these settings.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    # By default, AQE does not split a skewed join partition if that would add a shuffle before the next operator.
    # Here the next operator pre-aggregates, so splitting is always cheaper.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen over all feature columns produces one large method, which the JVM JIT-compiles late or, above
    # 8000 bytes, never. Such stages run faster as separate operators, though wider tables are then scanned row by row.
    "spark.sql.codegen.maxFields": "32",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
