"""Incrementally applies source corrections to a stored dataset, keeping it identical to a full rebuild.

A change is a source row with a signed ``copies`` count: 1 inserts the row, -1 retracts one copy, and an update is a
retraction plus an insert. Changes propagate through three layers of tables, all partitioned by date:

1. Each source has an append-only change log. A row is active if its copies sum to more than 0.
2. The hourly vitals and labs panels are recomputed from the change logs, for the affected hours only.
3. The affected stays are reassembled from the stored panels, and only changed rows are written.

Retracting a reading therefore reprocesses one hour of one stay, and closing an order or retracting an onset reads no
events. Changes come from a change feed or, for sources delivered as full snapshots, from a diff against the logs.
"""

import json
import math
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.catalogue import (
    CHART,
    FEATURES,
    LAB,
    STANDARD_CATALOGUE,
    FeatureCatalogue,
)
from wardclock.operators.distributions import STAY_HOUR, hourly_panel
from wardclock.operators.joins import range_join
from wardclock.operators.partitions import merge_join, estimate_num_partitions
from wardclock.plans.extraction import (
    ADMISSION_KEYS,
    COHORT_COLUMN_RENAMES,
    STAY_BOUNDS,
    accept_onsets,
    assemble_dataset,
    clean_measurements,
    dataset_schema,
    exposure_periods,
    is_numeric_measurement,
    select_cohort,
)
from wardclock.plans.updates import (
    FEEDS,
    SPAN_COLUMNS,
    changed_columns,
    spans_to_redo,
    touched_hours,
)
from wardclock.session import run_concurrently
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.states import get_source_states
from wardclock.sources.tables import (
    COLUMN_TYPES,
    REQUIRED_COLUMNS,
    Location,
    open_sources,
    with_declared_types,
)
from wardclock.storage import files
from wardclock.storage.upserts import Days, UpsertTable, touched_days
from wardclock.storage.workspace import stored, work_folder

Tables = Mapping[str, DataFrame]

# The timestamp column that partitions each source. Rows where it is null are ignored; patients has no such column.
_PARTITION_TIME_COLUMNS = {**FEEDS, "admissions": "admittime", "patients": None}

# The join keys that link each source to a stay.
_STAY_KEYS = {
    **dict.fromkeys(REQUIRED_COLUMNS, ["stay_id"]),
    "patients": ["subject_id"],
    "admissions": ["hadm_id"],
    LAB: ADMISSION_KEYS,
}


def build_signed_changes(
    added: Tables | None = None, withdrawn: Tables | None = None
) -> dict[str, DataFrame]:
    """Build the changes that insert the ``added`` rows and retract the ``withdrawn`` rows, keyed by source table."""
    changes: dict[str, DataFrame] = {}
    for copies, tables in ((1, added or {}), (-1, withdrawn or {})):
        for name, df in tables.items():
            signed = df.withColumn("copies", F.lit(copies))
            changes[name] = (
                changes[name].unionByName(signed) if name in changes else signed
            )
    return changes


def build_erasure_changes(sources: Tables, patients: DataFrame) -> dict[str, DataFrame]:
    """Build retractions for every row in the current ``sources`` whose ``subject_id`` appears in ``patients``."""
    subject_ids = patients.select("subject_id").distinct()
    return build_signed_changes(
        withdrawn={
            name: df.join(subject_ids, "subject_id", "left_semi")
            for name, df in sources.items()
        }
    )


def write_change_batch(
    spark: SparkSession, feed_path: str, batch_id: int, changes: Tables
) -> None:
    """Write ``changes`` to ``<feed_path>/<batch_id>/<table>.parquet`` and commit them with a ``_COMPLETE`` marker."""
    folder = f"{feed_path}/{batch_id}"
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{folder}/{name}.parquet")
            for name, df in changes.items()
        ],
    )
    files.write_bytes(spark, f"{folder}/_COMPLETE", b"")


class ChangeLog(UpsertTable):
    """The change log of one source table. Compaction nets retractions against their matching inserts."""

    def entries(self, batch_id: int, days: Days | None = None) -> DataFrame:
        """Return the changes up to ``batch_id``, unaggregated so that callers can filter them before the shuffle."""
        return (
            self.changes(days=days)
            .filter(F.col("batch") <= batch_id)
            .select(self.schema.names)
        )

    def current(self, changes: DataFrame) -> DataFrame:
        return net_changes(changes, F.max("batch").alias("batch"))


def net_changes(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``copies`` and compute any ``extra_aggs`` per distinct row, dropping rows that net to zero."""
    totals = entries.groupBy(entries.drop("copies", "batch").columns).agg(
        F.sum("copies").alias("copies"), *extra_aggs
    )
    return totals.filter(F.col("copies") != 0)


def get_active_rows(entries: DataFrame) -> DataFrame:
    """Return each distinct row that has more inserts than retractions, with its net ``copies``."""
    return net_changes(entries).filter(F.col("copies") > 0)


class CorrectableDataset:
    """A stored dataset maintained incrementally from inserts, updates and deletes in any of its seven sources.

    Batch 0 is the initial load, and change batches are numbered from 1. An out-of-order retraction cancels its insert
    when that arrives. The settings and rules are persisted, and the dataset cannot be reopened with different ones.

    A batch that deletes a patient is an erasure. It compacts all tables, so that no active file contains retracted or
    replaced data. Superseded files written by this instance are then deleted. The library does not delete files from
    earlier runs: ``superseded`` lists them, and the erasure is complete only once their owner has deleted them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        catalogue: FeatureCatalogue = STANDARD_CATALOGUE,
        partition_days: int = 1,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.catalogue = catalogue
        schema = dataset_schema(
            [*FEATURES, *catalogue.features(CHART), *catalogue.features(LAB)]
        )
        definition = (settings.values(), sorted(catalogue.rules))
        self.table = UpsertTable.open_or_create(
            spark,
            f"{folder}/table",
            f"{schema}, revision_count int",
            "hour",
            STAY_HOUR,
            partition_days,
            definition,
        )
        self.panels: dict[str, UpsertTable] = {}
        for name in (CHART, LAB):
            features_ddl = ", ".join(
                f"`{feature}` double" for feature in catalogue.features(name)
            )
            path = f"{folder}/panels/{name}"
            schema = f"stay_id bigint, hour timestamp_ntz, {features_ddl}"
            self.panels[name] = UpsertTable.open_or_create(
                spark, path, schema, "hour", STAY_HOUR, partition_days
            )
        self.ledgers: dict[str, ChangeLog] = {}
        for name, time_column in _PARTITION_TIME_COLUMNS.items():
            columns_ddl = ", ".join(
                f"{column} {COLUMN_TYPES[name][column]}"
                for column in REQUIRED_COLUMNS[name]
            )
            path = f"{folder}/ledgers/{name}"
            schema = f"{columns_ddl}, copies bigint"
            self.ledgers[name] = ChangeLog.open_or_create(
                spark, path, schema, time_column, (), partition_days
            )
        self._tables = [self.table, *self.panels.values(), *self.ledgers.values()]
        self._erasure_marker = f"{folder}/_ERASURE"

    def read(self) -> DataFrame:
        """Read the dataset. A row's ``revision_count`` is 1 if a change batch inserted it, plus 1 per update."""
        return self.table.read()

    def start(self, sources: Location) -> bool:
        """Run the initial load. Return False if it has already been committed."""
        return self.apply(
            0, build_signed_changes(added=open_sources(self.spark, sources))
        )

    def follow(self, feed_path: str) -> list[int]:
        """Apply the next consecutive complete batches under ``feed_path`` and return their IDs."""
        self._finish_erasures()
        first_batch_id = batch_id = self.table.last_batch() + 1
        while files.exists(self.spark, f"{feed_path}/{batch_id}/_COMPLETE"):
            paths = files.glob_paths(self.spark, f"{feed_path}/{batch_id}/*.parquet")
            changes = {
                path.rsplit("/", 1)[1].removesuffix(
                    ".parquet"
                ): self.spark.read.parquet(path)
                for path in paths
            }
            self.apply(batch_id, changes)
            batch_id += 1
        return list(range(first_batch_id, batch_id))

    def reconcile(self, sources: Location) -> list[str]:
        """Diff ``sources`` against the change logs and apply the result as the next batch, or as the initial load.

        Only tables whose files have changed since the last run are compared, and their names are returned. This
        method assigns its own batch IDs, so do not combine it with ``follow`` on the same dataset.
        """
        tables, batch_id = (
            open_sources(self.spark, sources),
            self.table.last_batch() + 1,
        )
        if any(change_log.has_batch(batch_id) for change_log in self.ledgers.values()):
            # An interrupted attempt already logged some tables from its own snapshot. Finish that batch as is; the
            # next one picks up the remaining changes, which may include the rest of an erasure.
            self.apply(batch_id, {})
            files.write_bytes(self.spark, self._erasure_marker, b"due")
            batch_id += 1
        states = get_source_states(tables)
        state_folder = f"{self.table.folder}/_sources"
        previous = json.loads(
            files.read_bytes(self.spark, f"{state_folder}/{batch_id - 1}") or "{}"
        )
        changed = {
            name: df
            for name, df in tables.items()
            if not states[name] or states[name] != previous.get(name)
        }
        if not changed:
            self._finish_erasures()
            return []
        changes = build_signed_changes(added=changed)
        for name, df in changes.items():
            retractions = (
                self.ledgers[name]
                .entries(batch_id - 1)
                .withColumn("copies", -F.col("copies"))
            )
            changes[name] = df.unionByName(retractions)
        self.apply(batch_id, changes)
        files.write_bytes(
            self.spark, f"{state_folder}/{batch_id}", json.dumps(states).encode()
        )
        return list(changed)

    def apply(self, batch_id: int, changes: Tables) -> bool:
        """Apply one batch of changes, keyed by source table. Return False if ``batch_id`` was already applied.

        The output table is committed last, so a partially failed batch is invisible to readers and safe to retry.
        """
        if unknown := changes.keys() - self.ledgers.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        if batch_id != 0 and not self.table.has_batch(batch_id - 1):
            raise ValueError(f"batch {batch_id} is out of sequence")
        typed = {name: with_declared_types(df, name) for name, df in changes.items()}

        if is_new := not self.table.has_batch(batch_id):
            run_concurrently(
                self.spark,
                [
                    partial(self._book, batch_id, name, typed.get(name))
                    for name in self.ledgers
                ],
            )
            changed = [
                name
                for name, change_log in self.ledgers.items()
                if change_log.changes(batch_id).inputFiles()
            ]
            if batch_id and "patients" in changed:
                patient_deltas = net_changes(
                    self.ledgers["patients"]
                    .changes(batch_id)
                    .select("subject_id", "copies")
                )
                if not patient_deltas.filter(F.col("copies") < 0).isEmpty():
                    files.write_bytes(self.spark, self._erasure_marker, b"due")
            with work_folder(self.spark):
                stays = stored(self._touched_stays(batch_id, changed), "stays")
                panel_jobs = [
                    partial(self._redo_panel, batch_id, name, stays, changed)
                    for name in self.panels
                ]
                run_concurrently(self.spark, panel_jobs)
                self._redo_rows(batch_id, stays)
        self._finish_erasures()
        return is_new

    def superseded(self) -> list[str]:
        """List the folders that no table references any more and that are left for their owner to delete."""
        return [folder for table in self._tables for folder in table.superseded()]

    def _finish_erasures(self) -> None:
        """Compact and vacuum all tables for a pending or interrupted erasure, once its batch has been applied."""
        marker = self._erasure_marker
        last_batch_id = self.table.last_batch()
        if files.read_bytes(self.spark, marker) == b"due" and not self.ledgers[
            "patients"
        ].has_batch(last_batch_id + 1):
            run_concurrently(
                self.spark,
                [
                    partial(table.compact, last_batch_id, min_folders=2)
                    for table in self._tables
                ],
            )
            run_concurrently(
                self.spark, [table.delete_superseded for table in self._tables]
            )
            files.write_bytes(self.spark, marker, b"done")

    def _book(self, batch_id: int, name: str, changes: DataFrame | None) -> None:
        """Append ``changes`` to a source's change log, dropping rows that can never affect the dataset."""
        change_log = self.ledgers[name]
        if changes is not None:
            changes = changes.select(change_log.schema.names)
            if change_log.time:
                changes = changes.filter(F.col(change_log.time).isNotNull())
            if name in self.panels:
                changes = changes.filter(
                    is_numeric_measurement(self.catalogue.for_table(name))
                )
            # The initial load, by far the largest batch, has no retractions and can skip the shuffle.
            if batch_id and (num_partitions := estimate_num_partitions(changes)):
                # An insert and its retraction are in different files, so map-side aggregation would not help.
                keys = (
                    [*_STAY_KEYS[name], change_log.time]
                    if change_log.time
                    else _STAY_KEYS[name]
                )
                changes = net_changes(changes.repartition(num_partitions, *keys)).hint(
                    "rebalance"
                )
            elif batch_id:
                changes = net_changes(changes)
        change_log.commit(batch_id, changes)

    def _touched_stays(
        self, batch_id: int, changed_tables: Collection[str]
    ) -> DataFrame:
        """Return the current version of each stay affected by the batch, plus its previous version if different.

        ``is_current`` distinguishes the versions, and ``has_moved`` is set on both if the ``icustays`` row changed.
        """
        entries = self.ledgers["icustays"].changes().filter(F.col("batch") <= batch_id)
        id_dfs = [entries.select("stay_id").limit(0)]
        for name in changed_tables:
            keys = (
                self.ledgers[name].changes(batch_id).select(_STAY_KEYS[name]).distinct()
            )
            id_dfs.append(
                keys
                if keys.columns == ["stay_id"]
                else entries.join(keys, keys.columns).select("stay_id")
            )
        return (
            entries.join(reduce(DataFrame.union, id_dfs), "stay_id", "left_semi")
            .groupBy(REQUIRED_COLUMNS["icustays"])
            .agg(
                (F.sum("copies") > 0).alias("is_current"),
                (F.max("batch") == batch_id).alias("has_moved"),
            )
            .filter(F.col("is_current") | F.col("has_moved"))
        )

    def _redo_panel(
        self,
        batch_id: int,
        name: str,
        stays: DataFrame,
        changed_tables: Collection[str],
    ) -> None:
        """Recompute the medians for hours with changed events and all hours of stays whose ``icustays`` row changed.

        The panels include stays outside the cohort, so an age correction does not invalidate them.
        """
        panel = self.panels[name]
        change_log = self.ledgers[name]
        join_keys = _STAY_KEYS[name]
        if name not in changed_tables and "icustays" not in changed_tables:
            panel.commit(batch_id, None)
            return
        changed_stays = stays.filter(F.col("has_moved"))
        current_stays = stays.filter(F.col("is_current")).withColumnsRenamed(
            COHORT_COLUMN_RENAMES
        )
        unchanged_stays = current_stays.filter(~F.col("has_moved")).select(SPAN_COLUMNS)
        hours = stored(
            touched_hours(
                change_log.changes(batch_id), unchanged_stays, join_keys
            ).distinct(),
            "hours",
        )
        spans = spans_to_redo(current_stays.filter(F.col("has_moved")), hours)

        extra_keys = [key for key in join_keys if key != "stay_id"]
        entries = range_join(
            change_log.entries(batch_id, touched_days(spans)),
            spans.select(*STAY_BOUNDS, *extra_keys),
            join_keys,
        )
        events = (
            get_active_rows(entries.drop(*COHORT_COLUMN_RENAMES.values()))
            if batch_id
            else entries
        )
        readings = clean_measurements(events, self.catalogue.for_table(name))
        medians = hourly_panel(
            readings, self.catalogue.features(name), extra_keys, weight="copies"
        )

        stale_rows = panel.read_for(
            changed_stays.select("stay_id"),
            batch_id - 1,
            touched_days(changed_stays, "intime", "outtime"),
        )
        panel.commit(
            batch_id,
            medians,
            deletes=stale_rows.select(STAY_HOUR).union(hours.select(STAY_HOUR)),
        )

    def _redo_rows(self, batch_id: int, stays: DataFrame) -> None:
        """Reassemble the affected ``stays`` from the stored panels, and upsert or delete the rows that changed."""
        settings = self.settings
        # Relevant orders and suspected infections can fall slightly outside the stay, so pad the date ranges.
        padding_hours = max(
            settings.order_lookback_hours,
            settings.lead_hours + settings.sofa_before_hours,
        )
        padding_days = math.ceil(padding_hours / 24)
        days = touched_days(stays, "intime", "outtime")
        padded_days = [
            (first - padding_days, last + padding_days) for first, last in days
        ]

        def read_active(name: str, days: Days | None = None) -> DataFrame:
            return get_active_rows(
                self.ledgers[name]
                .entries(batch_id, days)
                .join(stays, _STAY_KEYS[name], "left_semi")
            )

        def read_panel(panel: UpsertTable) -> DataFrame:
            # The initial load has one version of each hour and covers all stays, so skip deduplication and filtering.
            if not batch_id:
                return panel.changes(batch_id).select(panel.schema.names)
            return panel.read_for(cohort.select("stay_id"), batch_id, days)

        cohort = select_cohort(
            stays.filter(F.col("is_current")),
            read_active("patients"),
            read_active("admissions"),
            settings,
        )
        cohort = stored(cohort, "cohort")
        onsets = accept_onsets(read_active("sepsis3", padded_days), cohort, settings)
        rebuilt = assemble_dataset(
            cohort,
            *map(read_panel, self.panels.values()),
            exposure_periods(read_active("antibiotic", padded_days), cohort, settings),
            onsets.groupBy("stay_id").agg(F.min("sepsis_time").alias("sepsis_time")),
            settings,
        )
        if not batch_id:
            self.table.commit(batch_id, rebuilt.withColumn("revision_count", F.lit(0)))
            return

        row_struct = F.struct(rebuilt.columns)
        old = F.col("old")
        new = F.col("new")
        existing = self.table.read_for(stays.select("stay_id"), batch_id - 1, days)
        is_revised = old.isNull() | (changed_columns(rebuilt.dtypes) != "")
        revision_count = F.coalesce("revision_count", F.lit(0)) + is_revised.cast("int")
        new_rows = rebuilt.select(*STAY_HOUR, row_struct.alias("new"))
        old_rows = existing.select(
            *STAY_HOUR, row_struct.alias("old"), "revision_count"
        )
        value_columns = [
            new[name].alias(name) for name in rebuilt.columns if name not in STAY_HOUR
        ]
        diff = merge_join(new_rows, old_rows, STAY_HOUR, "full").filter(
            ~old.eqNullSafe(new)
        )
        revision_count = F.when(new.isNotNull(), revision_count).alias("revision_count")
        changes = diff.select(
            *STAY_HOUR, *value_columns, revision_count, new.isNull().alias("is_gone")
        )
        self.table.commit(batch_id, changes, deleted="is_gone")
