"""Detects changes to source tables from file metadata, without reading file contents."""

import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table's file count (`files`), total size (`bytes`), and a `digest` of its file paths, sizes and modification times.
SourceState = dict[str, int | str]

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def get_source_states(tables: Mapping[str, DataFrame]) -> dict[str, SourceState | None]:
    """Return the state of each table's input files, which changes when a file is added, removed or rewritten.

    The state is None (unknown) for a table with no input files, such as a JDBC table. Spark lists the files and
    aggregates their metadata, in parallel if there are many. The state does not cover view definitions over the files.
    """
    listings = []
    for name, df in tables.items():
        if paths := [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(path))
            for path in df.inputFiles()
        ]:
            listing = df.sparkSession.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
            listings.append(
                listing.select(
                    F.lit(name).alias("table"), "path", "length", "modificationTime"
                )
            )
    states = dict.fromkeys(tables)
    if listings:
        digest = F.hex(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).alias("digest")
        state_expr = F.struct(
            F.count("*").alias("files"), F.sum("length").alias("bytes"), digest
        )
        for name, state_row in (
            reduce(DataFrame.union, listings).groupBy("table").agg(state_expr).collect()
        ):
            states[name] = state_row.asDict()
    return states
