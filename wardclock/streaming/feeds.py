"""Streaming upserts for events whose stays may be unknown or still open when the events arrive."""

import sys
import uuid
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardclock.plans.extraction import COHORT_COLUMN_RENAMES, select_cohort
from wardclock.plans.updates import SPAN_COLUMNS
from wardclock.session import run_concurrently
from wardclock.settings import Settings
from wardclock.sources.states import get_source_states
from wardclock.sources.tables import Location, read_source
from wardclock.storage import files
from wardclock.storage.upserts import UpsertTable, touched_days
from wardclock.storage.workspace import stored, work_folder

# File source options for streaming from a directory tree. By default Spark ignores files modified more than a week
# before the newest one, so maxFileAge is raised to include them.
FEED_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFilesPerTrigger": "10000",
    "maxFileAge": "36500d",
}

_STAY_SCHEMA = "stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz, subject_id bigint, hadm_id bigint"


class MicroBatch(NamedTuple):
    """A micro-batch's new ``events`` and the table of all events ``received`` up to and including this batch.

    ``settled`` holds stays that the events reference and that are unchanged since the previous batch, so only the new
    events affect their rows. ``added`` holds stays closed or corrected since then, which need a full recompute.
    """

    number: int
    events: DataFrame
    received: UpsertTable
    settled: DataFrame
    added: DataFrame


def start_stay_upsert_stream(
    events: DataFrame,
    time_col: str,
    source: Location,
    cohort_settings: Settings | None,
    compute_upserts: Callable[[MicroBatch], DataFrame],
    table: UpsertTable,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``compute_upserts`` for each batch of ``events`` and upserts the result into ``table``.

    Stays are read from ``source`` and filtered by ``cohort_settings``, unless it is None. They are diffed against the
    known stays whenever their files change, and all events are retained, partitioned by ``time_col``. An event
    therefore takes effect as soon as its stay closes, and stale rows of corrected or removed stays are deleted.
    """
    spark = events.sparkSession
    days = table.partition_days
    received = UpsertTable.open_or_create(
        spark, f"{output}/received", events.schema.simpleString(), time_col, (), days
    )
    known_stays = UpsertTable.open_or_create(
        spark, f"{output}/stays", _STAY_SCHEMA, "icu_outtime", SPAN_COLUMNS, days
    )

    def sync_stays(batch_id: int) -> None:
        if known_stays.has_batch(batch_id):
            return
        table_names = (
            ["icustays", "patients", "admissions"] if cohort_settings else ["icustays"]
        )
        source_dfs = {name: read_source(spark, source, name) for name in table_names}
        states = get_source_states(source_dfs)
        fingerprint = repr((cohort_settings, states)).encode()
        if None not in states.values() and fingerprint == files.read_bytes(
            spark, f"{known_stays.folder}/_sources/{batch_id - 1}"
        ):
            known_stays.commit(batch_id, None)
        else:
            stays = (
                select_cohort(*source_dfs.values(), cohort_settings)
                if cohort_settings
                else source_dfs["icustays"]
            )
            stays = stays.withColumnsRenamed(COHORT_COLUMN_RENAMES).filter(
                F.col("icu_intime") <= F.col("icu_outtime")
            )
            current = stays.select(SPAN_COLUMNS)
            previous = known_stays.read(batch_id - 1)
            known_stays.commit(
                batch_id, current.subtract(previous), deletes=previous.subtract(current)
            )
        files.write_bytes(
            spark, f"{known_stays.folder}/_sources/{batch_id}", fingerprint
        )

    def get_referenced_stays(new_events: DataFrame, batch_id: int) -> DataFrame:
        # Stays are partitioned by end time, so prune partitions before the batch's earliest event: they cannot match.
        recent = known_stays.read(
            batch_id - 1,
            [
                (start, sys.maxsize)
                for start, _ in touched_days(new_events, time_col, time_col)
            ],
        )
        key_dfs = [
            new_events.select(key).distinct()
            for key in ("stay_id", "hadm_id")
            if key in new_events.columns
        ]
        return reduce(
            DataFrame.unionByName,
            [recent.join(key_df, key_df.columns, "left_semi") for key_df in key_dfs],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_folder(spark):
            # Commit both inputs first so that a batch replayed after a crash sees the same stays.
            run_concurrently(
                spark,
                [
                    partial(received.commit, batch_id, batch_df),
                    partial(sync_stays, batch_id),
                ],
            )
            new_events = received.changes(batch_id).select(events.columns)
            changes = known_stays.changes(batch_id)
            added = changes.filter(~F.col("deleted")).select(SPAN_COLUMNS)
            removed = changes.filter(F.col("deleted"))
            unchanged = stored(
                get_referenced_stays(new_events, batch_id)
                .distinct()
                .join(removed, "stay_id", "left_anti"),
                "settled",
            )
            stale_rows = table.read(batch_id - 1, touched_days(removed)).join(
                removed, "stay_id", "left_semi"
            )
            table.commit(
                batch_id,
                compute_upserts(
                    MicroBatch(batch_id, new_events, received, unchanged, added)
                ),
                deletes=stale_rows,
            )

    # Write a file with no records to force a batch on every start, picking up stays that closed since the last run.
    files.write_bytes(spark, f"{output}/starts/{uuid.uuid4().hex}.json", b"\n")
    startup_trigger = spark.readStream.schema(received.schema).json(f"{output}/starts")
    return (
        events.filter(F.col(time_col).isNotNull())
        .union(startup_trigger)
        .writeStream.foreachBatch(process_batch)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .option("checkpointLocation", f"{output}/progress")
        .start()
    )
