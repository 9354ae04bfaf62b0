"""The full extraction as a resumable pipeline: five stages, five checks, the published table and three reports.

Every result is persisted with its lineage: its settings, its input stages and the state of its upstream source files.
A run can therefore be resumed after a crash, repeated on a schedule or rerun with different settings, and each time
only the stale results are rebuilt.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardclock.catalogue import (
    CHART,
    LAB,
    STANDARD_CATALOGUE,
    FeatureCatalogue,
    load_catalogue,
)
from wardclock.operators.distributions import hourly_panel
from wardclock.operators.joins import has_long_span
from wardclock.plans import extraction, reports
from wardclock.plans.publish import write_both_copies
from wardclock.session import run_concurrently
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.states import SourceState, get_source_states
from wardclock.sources.tables import Location, open_sources
from wardclock.storage import files
from wardclock.storage.workspace import new_folder, stored, work_folder


@dataclass(frozen=True)
class StoredStage:
    """A materialized stage. ``version`` changes on every write; ``reused`` is true if this call skipped the write.

    ``sources`` holds the state of each upstream source table, whether it was read directly or through another stage.
    """

    name: str
    frame: DataFrame
    version: str
    reused: bool
    sources: Mapping[str, SourceState | None]


@dataclass(frozen=True)
class StageSpec:
    """A stage definition. ``build`` computes the stage from the DataFrames of ``inputs`` and any source tables.

    ``sources`` holds the states of those tables. ``parameters`` covers all other dependencies and is compared by its
    ``repr``. ``write`` is an optional writer that saves a DataFrame to a new folder when plain Parquet is not enough.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[StoredStage] = ()
    parameters: object = None
    write: Callable[[DataFrame, str], None] | None = None
    sources: Mapping[str, SourceState | None] = field(default_factory=dict)


class InputStages(NamedTuple):
    """The stored stages from which the dataset is assembled."""

    cohort: StoredStage
    vitals: StoredStage
    labs: StoredStage
    exposure: StoredStage
    onsets: StoredStage


class StageStore:
    """A folder with one Parquet table per stage.

    A stage replaces its previous version only once it is fully written, along with a completion marker that records
    its lineage: the run ID, its parameters, the versions of its input stages and the states of its sources. With
    ``resume``, a stage is reused only if its marker still matches, and a source of unknown state counts as changed.
    Without it every stage is rebuilt, which picks up changes that markers cannot detect, such as code changes.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False) -> None:
        self.spark = spark
        self.folder = folder
        self._run = files.read_bytes(spark, f"{folder}/_RUN") if resume else None
        if not self._run:
            self._run = uuid.uuid4().hex.encode()
            files.write_bytes(spark, f"{folder}/_RUN", self._run)

    def stage(self, spec: StageSpec) -> StoredStage:
        """Build and persist a stage, or reuse the stored result if it is up to date."""
        path = f"{self.folder}/{spec.name}"
        sources = {
            name: state
            for stage in (*spec.inputs, spec)
            for name, state in stage.sources.items()
        }
        lineage = json.dumps(
            [repr(spec.parameters), [stage.version for stage in spec.inputs], sources],
            sort_keys=True,
        )
        signature = hashlib.sha256(self._run + lineage.encode()).hexdigest()
        header, _, schema_json = (
            (files.read_bytes(self.spark, f"{path}/_FINISHED") or b"")
            .decode()
            .partition("\n")
        )
        version, _, stored_signature = header.partition(" ")
        if stored_signature == signature and None not in spec.sources.values():
            df = self.spark.read.schema(
                StructType.fromJson(json.loads(schema_json))
            ).parquet(path)
            return StoredStage(spec.name, df, version, True, sources)

        version = uuid.uuid4().hex
        with work_folder(self.spark), files.replacing(self.spark, path) as staging_path:
            df = spec.build(*(stage.frame for stage in spec.inputs))
            if spec.write:
                spec.write(df, staging_path)
            else:
                df.write.parquet(staging_path)
            files.write_bytes(
                self.spark,
                f"{staging_path}/_SOURCES",
                json.dumps(sources, indent=1).encode(),
            )
            marker = f"{version} {signature}\n{df.schema.json()}"
            files.write_bytes(self.spark, f"{staging_path}/_FINISHED", marker.encode())
        return StoredStage(
            spec.name,
            self.spark.read.schema(df.schema).parquet(path),
            version,
            False,
            sources,
        )

    def stages(self, *specs: StageSpec) -> list[StoredStage]:
        """Run independent stages concurrently. If one fails, the others still finish and are persisted."""
        return run_concurrently(
            self.spark, [partial(self.stage, spec) for spec in specs]
        )


def sepsis_extraction_run(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Run the full extraction, persist its 14 results and return size metrics for each."""
    store = StageStore(spark, output or new_folder(spark, "extraction"))
    return summarize_results(
        run_extraction(folder, store, catalogue=load_catalogue(spark, folder))
    ).drop("reused")


def refresh_extraction(
    spark: SparkSession,
    folder: Location,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the 14 results in ``output`` from the sources and flag those that were ``rebuilt``.

    Use this job for scheduled runs: it detects changes automatically and reads no source rows if there are none. The
    size metrics are materialized eagerly because the next run may replace the results.
    """
    results = run_extraction(
        folder,
        StageStore(spark, output, resume=True),
        settings,
        load_catalogue(spark, folder),
    )
    return stored(
        summarize_results(results)
        .withColumn("rebuilt", ~F.col("reused"))
        .drop("reused"),
        "result-sizes",
    )


def replace_cohort_stage(
    spark: SparkSession,
    folder: Location,
    output: str | None = None,
    min_stay_hours: float = 24,
) -> DataFrame:
    """Persist the stages, restrict the cohort to longer stays, and report rebuilt stages and row count changes."""
    output, catalogue = output or new_folder(spark, "stages"), load_catalogue(
        spark, folder
    )

    def run_and_summarize(settings: Settings, resume: bool) -> DataFrame:
        store = StageStore(spark, output, resume)
        path = new_folder(spark, "stage-sizes")
        inputs = store_input_stages(folder, store, settings, catalogue)
        summarize_results(
            [*inputs, store_dataset(store, inputs, settings)]
        ).write.parquet(path)
        return spark.read.parquet(path)

    before = run_and_summarize(DEFAULT_SETTINGS, resume=False)
    after = run_and_summarize(
        replace(DEFAULT_SETTINGS, min_stay_hours=min_stay_hours), resume=True
    )
    return before.join(after, "result_name").select(
        F.col("result_name").alias("stage_name"),
        before["row_count"].alias("rows_before"),
        after["row_count"].alias("rows_after"),
        (~after["reused"]).alias("rebuilt"),
    )


def run_extraction(
    location: Location,
    store: StageStore,
    settings: Settings = DEFAULT_SETTINGS,
    catalogue: FeatureCatalogue = STANDARD_CATALOGUE,
) -> list[StoredStage]:
    """Compute and persist all 14 results, reusing those in ``store`` that are still up to date.

    The dataset is stored as a draft and checked before it replaces the published table. The reports are then
    computed from the published table itself.
    """
    inputs = store_input_stages(location, store, settings, catalogue)
    cohort = inputs.cohort
    draft = store_dataset(store, inputs, settings, name="draft_dataset")
    check_stages = store.stages(
        StageSpec("check_label_times", reports.label_times, [draft]),
        StageSpec(
            "check_early_labels",
            partial(reports.early_labels, settings=settings),
            [draft, cohort],
        ),
        StageSpec("check_antibiotics", reports.antibiotic_use, [draft]),
        StageSpec(
            "check_antibiotics_by_label", reports.antibiotic_use_by_label, [draft]
        ),
        StageSpec("check_time_window", reports.hours_in_stay, [draft, cohort]),
    )
    published = store.stage(
        StageSpec("sepsis_dataset", lambda df: df, [draft], write=write_both_copies)
    )
    report_stages = store.stages(
        StageSpec("report_summary", reports.summary, [published]),
        StageSpec("report_antibiotic_counts", reports.antibiotic_counts, [published]),
        StageSpec("report_top_combinations", reports.top_combinations, [published]),
    )
    return [*inputs, published, *check_stages, *report_stages]


def store_input_stages(
    location: Location,
    store: StageStore,
    settings: Settings,
    catalogue: FeatureCatalogue,
) -> InputStages:
    """Persist the five input stages. Each declares its settings and sources, so only affected stages are rebuilt."""
    sources = open_sources(store.spark, location)
    states = get_source_states(sources)

    def spec(
        name: str,
        build: Callable,
        tables: list[str],
        parameters: object,
        *inputs: StoredStage,
    ) -> StageSpec:
        return StageSpec(
            name,
            build,
            inputs,
            parameters,
            sources={table: states[table] for table in tables},
        )

    def build_cohort() -> DataFrame:
        return extraction.select_cohort(
            sources["icustays"], sources["patients"], sources["admissions"], settings
        )

    def build_vitals(cohort: DataFrame) -> DataFrame:
        return hourly_panel(
            extraction.chart_readings(sources[CHART], cohort, catalogue),
            catalogue.features(CHART),
        )

    def build_labs() -> DataFrame:
        stays = sources["icustays"].withColumnsRenamed(extraction.COHORT_COLUMN_RENAMES)
        readings = extraction.lab_readings(sources[LAB], stays, catalogue)
        return hourly_panel(
            readings, catalogue.features(LAB), joined_on=extraction.ADMISSION_KEYS
        )

    build_exposure = partial(
        extraction.hourly_exposure, sources["antibiotic"], settings=settings
    )
    build_onsets = partial(
        extraction.accept_onsets, sources["sepsis3"], settings=settings
    )
    eligibility = settings.values("min_stay_hours", "min_age", "max_age")
    onset_window = settings.values(
        "sofa_before_hours", "sofa_after_hours", "warmup_hours"
    )

    def store_cohort_and_dependents() -> list[StoredStage]:
        cohort = store.stage(
            spec(
                "icu_cohort",
                build_cohort,
                ["icustays", "patients", "admissions"],
                eligibility,
            )
        )
        dependents = store.stages(
            spec(
                "vitals_hourly",
                build_vitals,
                [CHART],
                catalogue.for_table(CHART),
                cohort,
            ),
            spec(
                "antibiotic_hours",
                build_exposure,
                ["antibiotic"],
                settings.values("order_lookback_hours"),
                cohort,
            ),
            spec("sepsis_onsets", build_onsets, ["sepsis3"], onset_window, cohort),
        )
        return [cohort, *dependents]

    # The lab panel covers all stays, so it does not depend on the cohort stage and can run in parallel with it.
    store_labs = partial(
        store.stage,
        spec("labs_hourly", build_labs, [LAB, "icustays"], catalogue.for_table(LAB)),
    )
    (cohort, vitals, exposure, onsets), labs = run_concurrently(
        store.spark, [store_cohort_and_dependents, store_labs]
    )
    return InputStages(cohort, vitals, labs, exposure, onsets)


def store_dataset(
    store: StageStore,
    inputs: InputStages,
    settings: Settings,
    name: str = "sepsis_dataset",
) -> StoredStage:
    """Assemble the dataset from the stored ``inputs`` and persist it unsorted."""

    def build(
        cohort: DataFrame,
        vitals: DataFrame,
        labs: DataFrame,
        hours: DataFrame,
        onsets: DataFrame,
    ) -> DataFrame:
        exposure = (
            extraction.filter_to_measured_days(hours, vitals, labs)
            if has_long_span(cohort)
            else hours
        )
        return extraction.assemble_dataset(
            cohort, vitals, labs, exposure, onsets, settings
        )

    return store.stage(
        StageSpec(
            name,
            build,
            inputs,
            parameters=settings.values("lead_hours", "warmup_hours"),
        )
    )


def summarize_results(results: Sequence[StoredStage]) -> DataFrame:
    """Count the rows, stays and non-null cells of each result as read from storage. Empty results also get a row."""
    cell_count_dfs, metadata = [], []
    for result in results:
        name = F.lit(result.name).alias("result_name")
        has_stay_id = "stay_id" in result.frame.columns
        stay_id = F.col("stay_id") if has_stay_id else F.lit(None).cast("bigint")
        non_null_count = sum(
            F.col(column).isNotNull().cast("int") for column in result.frame.columns
        )
        cell_count_dfs.append(
            result.frame.select(
                name, stay_id.alias("stay_id"), non_null_count.alias("cells")
            )
        )
        metadata.append(
            F.struct(
                name,
                F.lit(has_stay_id).alias("per_stay"),
                F.lit(result.reused).alias("reused"),
            )
        )

    combined_df = reduce(DataFrame.union, cell_count_dfs)
    metadata_df = combined_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.array(metadata))
    )
    return (
        combined_df.unionByName(metadata_df, allowMissingColumns=True)
        .groupBy("result_name")
        .agg(
            F.count("cells").alias("row_count"),
            F.when(F.bool_or("per_stay"), F.count_distinct("stay_id")).alias(
                "stay_count"
            ),
            F.coalesce(F.sum("cells"), F.lit(0)).alias("filled_cells"),
            F.bool_or("reused").alias("reused"),
        )
    )
