"""Streaming queries for ingestion validation, chart event sessionization, shock alerts and risk scoring.

The first three write to ``<output>/table``, which can be read with ``UpsertTable(spark, path).read()``.
``source`` is the location of the non-streaming source tables.
"""

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardclock.analysis.screening import LOW_SBP
from wardclock.catalogue import CHART, LAB, FeatureCatalogue, load_catalogue
from wardclock.functions import to_hour_index
from wardclock.models.logistic import LogisticModel
from wardclock.operators.distributions import STAY_HOUR
from wardclock.operators.joins import join_lookup, range_join, merge_intervals
from wardclock.plans.extraction import (
    ADMISSION_KEYS,
    clean_measurements,
    is_numeric_measurement,
)
from wardclock.plans.updates import SPAN_COLUMNS, spans_to_redo
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import Location, conform_to_schema, read_source
from wardclock.storage.upserts import UpsertTable, touched_days
from wardclock.storage.workspace import work_folder
from wardclock.streaming.feeds import MicroBatch, start_stay_upsert_stream

# Lactate threshold (mmol/L) for tissue hypoxia, and the maximum time difference to a low blood pressure reading.
HIGH_LACTATE = 2
MATCH_WINDOW_HOURS = 1

_ALERT_KEYS = ["labevent_id", "stay_id", "charttime"]


def start_chart_intake(
    chartevents: DataFrame,
    source: Location,
    output: str,
    trigger_interval: str | None = None,
    catalogue: FeatureCatalogue | None = None,
    partition_days: int = 1,
) -> StreamingQuery:
    """Start a query that deduplicates and validates numeric readings that have a catalogue rule.

    Valid readings are appended to the table, and the rest go to ``quarantine`` with their ``outcome``. Duplicates on
    stay, time, item and value are dropped however late they arrive, by comparing each batch with the stored readings
    for the same dates.
    """
    spark = chartevents.sparkSession
    rules = (catalogue or load_catalogue(spark, source)).for_table(CHART)
    schema = "stay_id bigint, charttime timestamp_ntz, itemid bigint, valuenum double, outcome string"
    accepted = UpsertTable.open_or_create(
        spark, f"{output}/table", schema, "charttime", (), partition_days
    )
    quarantine = UpsertTable.open_or_create(
        spark, f"{output}/quarantine", schema, "charttime", (), partition_days
    )
    chart_time = F.col("charttime")
    value = F.col("valuenum")
    outcome = (
        F.when(F.col("has_stay").isNull(), "unknown_stay")
        .when(
            (chart_time < F.col("intime")) | (chart_time > F.col("outtime")),
            "outside_stay",
        )
        .when(~value.between(F.col("valid_low"), F.col("valid_high")), "out_of_range")
        .otherwise("accepted")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        icustays = read_source(spark, source, "icustays")
        stays = icustays.select(
            "stay_id", "intime", "outtime", F.lit(True).alias("has_stay")
        )
        with work_folder(spark) as work_dir:
            batch_df.write.parquet(f"{work_dir}/arrived")
            readings = spark.read.schema(batch_df.schema).parquet(f"{work_dir}/arrived")
            day_ranges = touched_days(readings, "charttime", "charttime")
            seen = accepted.read(batch_id - 1, day_ranges).union(
                quarantine.read(batch_id - 1, day_ranges)
            )
            (
                join_lookup(
                    readings.subtract(seen.select(readings.columns)),
                    stays,
                    ["stay_id"],
                    "charttime",
                    "left",
                )
                .join(F.broadcast(rules.to_frame(spark)), "itemid")
                .select(
                    *readings.columns,
                    outcome.alias("outcome"),
                    chart_time.cast("date").alias("date"),
                )
                .hint("rebalance", "date")
                .write.parquet(f"{work_dir}/checked")
            )
            validated = spark.read.schema(schema).parquet(f"{work_dir}/checked")
            accepted.commit(batch_id, validated.filter(F.col("outcome") == "accepted"))
            quarantine.commit(
                batch_id, validated.filter(F.col("outcome") != "accepted")
            )

    return (
        conform_to_schema(chartevents, CHART)
        .filter(is_numeric_measurement(rules))
        .writeStream.foreachBatch(ingest_batch)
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


def maintain_monitoring_sessions(
    chartevents: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    max_gap_hours: int = 2,
    partition_days: int = 1,
) -> StreamingQuery:
    """Start a query that maintains one row per session, splitting each stay's events at gaps over ``max_gap_hours``.

    Spark's session windows need a watermark to emit results, which drops late rows. This query uses the stored sessions
    as state instead, so a late row can still extend a session or merge two. Sessions are partitioned by end time, and
    each batch reads only those that were still open at or after its earliest event.
    """
    spark = chartevents.sparkSession
    keys = ["stay_id", "session_end"]
    schema = "stay_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, row_count bigint"
    table = UpsertTable.open_or_create(
        spark, f"{output}/table", schema, keys[1], keys, partition_days, max_gap_hours
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with work_folder(spark) as work_dir:
            # Events in a tumbling window no longer than the gap always share a session, so high-frequency input can be
            # pre-aggregated to one row per window before the shuffle.
            batch_df.groupBy(
                "stay_id", F.window("charttime", f"{max_gap_hours} hours")
            ).agg(
                F.min("charttime").alias("session_start"),
                F.max("charttime").alias("session_end"),
                F.count("*").alias("row_count"),
            ).drop(
                "window"
            ).write.parquet(
                f"{work_dir}/fragments"
            )
            fragments = spark.read.schema(schema).parquet(f"{work_dir}/fragments")

            day_ranges = touched_days(
                fragments,
                "session_start",
                "session_end",
                margin_days=max_gap_hours // 24 + 1,
            )
            existing_sessions = (
                table.read(
                    batch_id - 1, [(start, sys.maxsize) for start, _ in day_ranges]
                )
                .join(fragments, "stay_id", "left_semi")
                .withColumn("stored_end", F.col("session_end"))
            )
            sessions = merge_intervals(
                existing_sessions.unionByName(fragments, allowMissingColumns=True),
                ["stay_id"],
                "session_start",
                "session_end",
                F.sum("row_count").alias("row_count"),
                F.bool_or(F.col("stored_end").isNull()).alias("has_grown"),
                F.collect_list("stored_end").alias("absorbed"),
                max_gap_hours=max_gap_hours,
            )
            changed = sessions.filter(F.col("has_grown"))
            table.commit(
                batch_id,
                changed,
                deletes=changed.select(
                    "stay_id", F.explode("absorbed").alias("session_end")
                ),
            )

    return (
        chartevents.select("stay_id", "charttime")
        .writeStream.foreachBatch(upsert_sessions)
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


def maintain_shock_alerts(
    chartevents: DataFrame,
    labevents: DataFrame,
    source: Location,
    output: str,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    catalogue: FeatureCatalogue | None = None,
    partition_days: int = 1,
) -> StreamingQuery:
    """Start a query that upserts one alert per high lactate result with low systolic readings within an hour.

    Only cohort stays are included. Both event types are persisted on arrival, so they may arrive in any order and with
    any delay. Each batch recomputes the alerts for the hours around its events.
    """
    spark = chartevents.sparkSession
    rules = (catalogue or load_catalogue(spark, source)).for_features("sbp", "lactate")
    schema = (
        "labevent_id bigint, stay_id bigint, charttime timestamp_ntz, lactate double, low_readings bigint,"
        " lowest_sbp double"
    )
    alerts = UpsertTable.open_or_create(
        spark,
        f"{output}/table",
        schema,
        "charttime",
        _ALERT_KEYS,
        partition_days,
        rules,
    )
    low_sbp = (
        clean_measurements(chartevents, rules.for_table(CHART))
        .filter(F.col("value") < LOW_SBP)
        .select("stay_id", "charttime", F.col("value").alias("sbp"))
    )
    high_lactate = (
        clean_measurements(labevents, rules.for_table(LAB))
        .filter(F.col("value") > HIGH_LACTATE)
        .select(
            "labevent_id", *ADMISSION_KEYS, "charttime", F.col("value").alias("lactate")
        )
    )

    def compute_alerts(batch: MicroBatch) -> DataFrame:
        new_sbp = range_join(
            batch.events.select(low_sbp.columns), batch.settled, ["stay_id"]
        )
        new_lactate = range_join(
            batch.events.select(high_lactate.columns), batch.settled, ADMISSION_KEYS
        )
        hours = (
            new_sbp.select(*SPAN_COLUMNS, "hour")
            .union(new_lactate.select(*SPAN_COLUMNS, "hour"))
            .distinct()
        )

        def read_events(
            columns: list[str], join_keys: list[str], margin: timedelta
        ) -> DataFrame:
            nearby_hours = F.sequence(
                F.col("hour") - margin,
                F.col("hour") + margin,
                F.lit(timedelta(hours=1)),
            )
            spans = spans_to_redo(
                batch.added, hours.withColumn("hour", F.explode(nearby_hours))
            )
            return range_join(
                batch.received.read(batch.number, touched_days(spans)).select(columns),
                spans,
                join_keys,
            )

        lactate_results = read_events(
            high_lactate.columns, ADMISSION_KEYS, timedelta(hours=MATCH_WINDOW_HOURS)
        )
        return match_low_pressures(
            lactate_results,
            read_events(
                low_sbp.columns, ["stay_id"], timedelta(hours=2 * MATCH_WINDOW_HOURS)
            ),
        )

    events = high_lactate.unionByName(low_sbp, allowMissingColumns=True)
    return start_stay_upsert_stream(
        events,
        "charttime",
        source,
        settings,
        compute_alerts,
        alerts,
        output,
        trigger_interval,
    )


def match_low_pressures(lactate_results: DataFrame, low_sbp: DataFrame) -> DataFrame:
    """Compute ``low_readings`` and ``lowest_sbp`` over each lactate result's match window, dropping unmatched results.

    Time is bucketed into blocks as long as the full match window, so each window covers a suffix of one block and a
    prefix of the next. Both are computed as running aggregates. This avoids a pairwise join of results and readings,
    and lets separate tasks sort a stay's blocks.
    """
    chart_time = F.col("charttime")
    margin = timedelta(hours=MATCH_WINDOW_HOURS)
    is_start = F.col("is_start")
    bounds = lactate_results.select(
        *_ALERT_KEYS, "lactate", F.explode(F.lit([True, False])).alias("is_start")
    ).withColumn(
        "at", F.when(is_start, chart_time - margin).otherwise(chart_time + margin)
    )
    readings = low_sbp.groupBy("stay_id", chart_time.alias("at")).agg(
        F.count("*").alias("low_readings"), F.min("sbp").alias("lowest_sbp")
    )
    block_window = Window.partitionBy("stay_id", "block")
    prefix = block_window.orderBy("at")
    suffix = block_window.orderBy(F.desc("at"))
    aggs = {"low_readings": F.sum("low_readings"), "lowest_sbp": F.min("lowest_sbp")}
    running_aggs = {
        name: F.when(is_start, agg.over(suffix)).otherwise(agg.over(prefix))
        for name, agg in aggs.items()
    }
    return (
        bounds.unionByName(readings, allowMissingColumns=True)
        .withColumn("block", F.floor(to_hour_index("at") / (2 * MATCH_WINDOW_HOURS)))
        .withColumns(running_aggs)
        .filter(is_start.isNotNull() & F.col("low_readings").isNotNull())
        .groupBy(*_ALERT_KEYS, "lactate")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )


def start_risk_scoring(
    hourly_features: DataFrame,
    model_path: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each stay-hour with the saved model.

    Scores are appended exactly once to the Parquet table ``<output>/table``. A model with no coefficients produces no
    rows.
    """
    model = LogisticModel.from_frame(
        hourly_features.sparkSession.read.parquet(model_path)
    )
    return (
        hourly_features.filter(F.lit(bool(model.coefficients)))
        .select(*STAY_HOUR, model.risk().alias("risk"))
        .writeStream.format("parquet")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .option("checkpointLocation", f"{output}/progress")
        .start(f"{output}/table")
    )
