"""Deterioration warnings for patients still in the ICU, computed from sliding windows over the live bedside stream.

Warnings are only useful while recent, so unlike the other streaming queries this one bounds lateness with a watermark.
This lets it keep windows in Spark's state store, which evicts each one once the watermark passes it. State size
therefore scales with the number of occupied beds rather than the length of the history.
"""

import sys
import uuid
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardclock.catalogue import CHART, FeatureCatalogue, load_catalogue
from wardclock.functions import HOURS_BEFORE_1970, to_hour_index, from_hour_index
from wardclock.operators.joins import join_lookup
from wardclock.plans.extraction import clean_measurements
from wardclock.session import run_concurrently
from wardclock.sources.tables import Location, read_source, with_declared_types
from wardclock.storage import files
from wardclock.storage.upserts import UpsertTable
from wardclock.storage.workspace import stored, work_folder

# A vital sign triggers a warning if its window maximum exceeds the upper limit or its minimum is below the lower limit.
UPPER_LIMITS = {"hr": 90, "resp": 20, "temp": 38}
LOWER_LIMITS = {"sbp": 90}

_WINDOW_KEYS = ["stay_id", "window_end"]
_WINDOW_SCHEMA = (
    "stay_id bigint, window_end timestamp_ntz, reading_count bigint, max_hr double, max_resp double, max_temp double,"
    " min_sbp double, warning_count int, provisional boolean"
)
_REJECTED_READING_SCHEMA = "stay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, valuenum double, reason string"


@dataclass(frozen=True)
class WindowRules:
    """Sliding window and lateness settings. Windows are ``hours`` long and one ends on every clock hour.

    A reading is on time if its ``storetime`` is between ``early_hours`` before and ``late_hours`` after its
    ``charttime``. Input is expected in ``storetime`` order, but rows may lag the latest row of an earlier batch by up
    to ``disorder_hours``.
    """

    hours: int = 4
    early_hours: int = 1
    late_hours: int = 6
    disorder_hours: int = 0


def maintain_open_stay_warnings(
    chartevents: DataFrame,
    source: Location,
    output: str,
    trigger_interval: str | None = None,
    catalogue: FeatureCatalogue | None = None,
    rules: WindowRules = WindowRules(),
    partition_days: int = 1,
) -> StreamingQuery:
    """Start a query that upserts vital sign extremes and warning counts per stay and window into ``<output>/table``.

    Every stay is included from its ``intime``, regardless of eligibility or whether it is still open. The stays' file
    listing is refreshed after each batch, so new admissions take effect in the next one. A window is written as soon as
    it has a reading, and remains ``provisional`` until any further reading would exceed the allowed lateness. Readings
    that are not on time go to ``<output>/quarantine`` with a ``reason``.

    Input that is more out of order than ``rules`` allows loses readings, which the query progress reports as
    ``numRowsDroppedByWatermark``.
    """
    spark = chartevents.sparkSession
    vitals = (
        (catalogue or load_catalogue(spark, source))
        .for_table(CHART)
        .for_features(*UPPER_LIMITS, *LOWER_LIMITS)
    )
    table = UpsertTable.open_or_create(
        spark,
        f"{output}/table",
        _WINDOW_SCHEMA,
        "window_end",
        _WINDOW_KEYS,
        partition_days,
        definition=(vitals, rules),
    )
    quarantine = UpsertTable.open_or_create(
        spark,
        f"{output}/quarantine",
        _REJECTED_READING_SCHEMA,
        "charttime",
        (),
        partition_days,
    )

    chart_time = F.col("charttime")
    store_time = F.col("storetime")
    rejection_reason = (
        F.when(store_time.isNull(), "no_storetime")
        .when(store_time < chart_time - timedelta(hours=rules.early_hours), "too_early")
        .when(store_time > chart_time + timedelta(hours=rules.late_hours), "too_late")
    )
    valid = clean_measurements(
        with_declared_types(chartevents, CHART, "storetime"), vitals
    ).dropna(subset="value")
    stays = read_source(spark, source, "icustays").select("stay_id", "intime")
    stays.createTempView(stays_view := f"stays_{uuid.uuid4().hex}")
    readings = join_lookup(valid, stays, ["stay_id"], "charttime").filter(
        chart_time >= F.col("intime")
    )
    readings = readings.withColumn("reason", rejection_reason)

    # Write windows and quarantined readings from a single query so that they share a checkpoint.
    windows = aggregate_sliding_windows(
        readings.filter(F.col("reason").isNull()), rules
    ).select(F.struct("*").alias("changed"))
    quarantined = readings.filter(F.col("reason").isNotNull()).select(
        F.struct(quarantine.schema.names).alias("untimely")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with work_folder(spark):
            batch = stored(batch, "batch")
            changed, rejected = (
                batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
                for name in batch.columns
            )
            upsert_windows = partial(_store_windows, table, batch_id, changed, rules)
            run_concurrently(
                spark, [upsert_windows, partial(quarantine.commit, batch_id, rejected)]
            )
        spark.catalog.refreshTable(stays_view)

    return (
        windows.unionByName(quarantined, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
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


def aggregate_sliding_windows(readings: DataFrame, rules: WindowRules) -> DataFrame:
    """Aggregate on-time ``readings`` per stay and sliding window, including the hour index of the latest ``storetime``.

    Once a reading has been seen, the stream's store time is at most ``early_hours`` behind that reading's event time,
    and later readings have event times at most ``late_hours`` behind that. A watermark delayed by their sum therefore
    drops nothing. Readings are partially aggregated before the shuffle, so high-frequency devices do not cause skew.
    """

    def feature_value(feature: str) -> Column:
        return F.when(F.col("feature") == feature, F.col("value"))

    max_values = {name: F.max(feature_value(name)) for name in UPPER_LIMITS}
    min_values = {name: F.min(feature_value(name)) for name in LOWER_LIMITS}
    # Round before comparing, because 100.4 Fahrenheit converts to slightly more than 38 Celsius.
    comparison_values = {**max_values, "temp": F.round(max_values["temp"], 2)}
    limit_checks = [
        comparison_values[name] > limit for name, limit in UPPER_LIMITS.items()
    ]
    limit_checks += [min_values[name] < limit for name, limit in LOWER_LIMITS.items()]
    return (
        # Watermarks need a zoned timestamp. Deriving it from the hour index makes it independent of the time zone.
        readings.withColumn(
            "instant", F.timestamp_seconds(to_hour_index("charttime") * 3600)
        )
        .withWatermark(
            "instant",
            f"{rules.early_hours + rules.late_hours + rules.disorder_hours} hours",
        )
        .groupBy("stay_id", F.window("instant", f"{rules.hours} hours", "1 hour"))
        .agg(
            F.count("*").alias("reading_count"),
            *(value.alias(f"max_{name}") for name, value in max_values.items()),
            *(value.alias(f"min_{name}") for name, value in min_values.items()),
            sum(check.eqNullSafe(True).cast("int") for check in limit_checks).alias(
                "warning_count"
            ),
            F.max(to_hour_index("storetime")).alias("stored_hour"),
        )
        .withColumn(
            "window_end", from_hour_index(F.floor(F.unix_seconds("window.end") / 3600))
        )
        .drop("window")
    )


def _store_windows(
    table: UpsertTable, batch: int, changed: DataFrame, rules: WindowRules
) -> None:
    """Upsert the ``changed`` windows, along with any that became final without receiving new readings.

    The high-water mark is the latest ``storetime`` hour of any on-time reading. It is persisted per batch so that a
    batch replayed after a crash starts from the same value.
    """
    spark = table.spark
    grace_hours = rules.late_hours + rules.disorder_hours
    previous_mark = int(
        files.read_bytes(spark, f"{table.folder}/_clock/{batch - 1}") or 0
    )
    high_water_mark = max(
        previous_mark, changed.agg(F.max("stored_hour")).first()[0] or 0
    )
    files.write_bytes(
        spark, f"{table.folder}/_clock/{batch}", str(high_water_mark).encode()
    )

    is_provisional = to_hour_index("window_end") + grace_hours > high_water_mark
    recent = table.read(
        batch - 1,
        [((previous_mark - grace_hours - HOURS_BEFORE_1970) // 24, sys.maxsize)],
    )
    finalized = recent.filter(F.col("provisional") & ~is_provisional).join(
        changed, _WINDOW_KEYS, "left_anti"
    )
    windows = changed.unionByName(finalized, allowMissingColumns=True)
    table.commit(batch, windows.withColumn("provisional", is_provisional))
