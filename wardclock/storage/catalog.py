"""Helpers for replacing tables in the session catalog."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardclock.storage.workspace import new_folder


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared work folder, for jobs run without a target database."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}", folder=new_folder(spark, prefix)
    )
    return name


@contextmanager
def replacing_tables(spark: SparkSession, names: Sequence[str]) -> Iterator[list[str]]:
    """Yield unique staging table names, and rename those tables to ``names`` once the ``with`` block succeeds.

    An existing table is renamed to ``<name>_replaced_<id>``, because dropping it might delete its files.
    """
    version = uuid.uuid4().hex
    rename_sql = "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)"
    yield [f"{name}_{version}" for name in names]
    for name in names:
        if spark.catalog.tableExists(name):
            spark.sql(rename_sql, {"old": name, "new": f"{name}_replaced_{version}"})
        spark.sql(rename_sql, {"old": f"{name}_{version}", "new": name})
