"""Turns intensive-care records into a labelled hourly dataset for early sepsis prediction."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardclock.catalogue import CHART, LAB, FeatureCatalogue, load_catalogue
from wardclock.challenge.files import export_challenge_files, ingest_challenge_folder
from wardclock.cleaning.drug_names import resolve_antibiotic_names
from wardclock.cleaning.units import write_harmonized_events
from wardclock.models.imputation import impute_hourly_features
from wardclock.models.risk import sepsis_risk_logistic
from wardclock.plans.corrections import CorrectableDataset
from wardclock.plans.extraction import dataset_schema
from wardclock.plans.publish import publish_to_catalog
from wardclock.plans.run import StageStore, run_extraction
from wardclock.plans.study import publish_by_stay
from wardclock.plans.updates import FEEDS, MaintainedDataset, load_discharge_years
from wardclock.registry import JOB_GROUPS, JOBS
from wardclock.session import RECOMMENDED_SETTINGS
from wardclock.settings import Settings
from wardclock.sources.tables import (
    SCHEMAS,
    SourceError,
    database_sources,
    ingest_lab_csv,
    open_sources,
)
from wardclock.storage import files
from wardclock.storage.workspace import work_folder
from wardclock.streaming import deterioration, monitoring, panels
from wardclock.streaming.feeds import FEED_OPTIONS

# The tables that each stream takes as feeds.
STREAM_FEEDS = {
    "dataset": list(FEEDS),
    "vitals": [CHART],
    "labs": [LAB],
    "antibiotics": ["antibiotic"],
    "latest-vitals": [CHART],
    "intake": [CHART],
    "shock-alerts": [CHART, LAB],
    "sessions": [CHART],
    "warnings": [CHART],
}

_EVERY_HELP = "keep running, with a batch every such interval as '1 minute'; by default, catch up and stop"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove its intermediate tables when it is done."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.run is None:
        for title, group in JOB_GROUPS.items():
            print(title)
            for function in group:
                print(f"  {function.__name__:28} {function.__doc__.splitlines()[0]}")
        return

    spark = (
        SparkSession.builder.appName("wardclock")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    try:
        if options.database:
            options.sources = database_sources(spark, options.sources)
        with work_folder(spark):
            options.run(spark, options)
    except (SourceError, AnalysisException) as error:
        parser.exit(1, f"wardclock: {error}\n")


def build_parser() -> ArgumentParser:
    """The command line's commands and options."""
    parser = ArgumentParser(prog="wardclock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, database=False)
        return subparser

    extract_options = _add_definition_arguments(command(extract))
    extract_options.add_argument(
        "--resume",
        action="store_true",
        help="redo only the results that are out of date",
    )
    extract_options.add_argument(
        "--publish-as", metavar="TABLE", help="also publish to this catalog table"
    )

    _add_definition_arguments(command(load_year)).add_argument(
        "years", type=int, nargs="+", help="the years of discharge"
    )
    _add_definition_arguments(command(export_challenge))

    late_options = _add_definition_arguments(command(merge_late))
    late_options.add_argument(
        "--batch",
        nargs=2,
        metavar=("NUMBER", "FOLDER"),
        help="tables with just the new rows",
    )

    _add_definition_arguments(command(correct)).add_argument(
        "--feed", help="folder with the numbered batches of changes"
    )

    study_options = _add_definition_arguments(
        command(publish_study), "database of the catalog for the two tables"
    )
    study_options.add_argument(
        "--buckets", type=int, metavar="N", help="default: one per shuffle partition"
    )

    for run in (harmonize_units, resolve_drugs, impute):
        _add_source_arguments(command(run)).add_argument(
            "output", help="folder for the results"
        )

    stream_options = command(stream)
    stream_options.add_argument("name", choices=STREAM_FEEDS)
    stream_options.add_argument(
        "landing", help="folder in which files arrive, in one subfolder per table"
    )
    _add_definition_arguments(stream_options).add_argument("--every", help=_EVERY_HELP)

    _add_source_arguments(command(fit_baseline)).add_argument(
        "model", help="new folder for the model"
    )

    score_options = command(score)
    score_options.add_argument("model", help="folder of a stored baseline model")
    score_options.add_argument(
        "landing", help="folder in which files of dataset hours arrive"
    )
    score_options.add_argument("output", help="folder for the scores")
    score_options.add_argument("--every", help=_EVERY_HELP)

    lab_options = command(ingest_labs)
    lab_options.add_argument("dump", help="folder of CSV files")
    lab_options.add_argument(
        "output", help="new folder for the table and the quarantine"
    )
    lab_options.add_argument("--crlf", action="store_true", help="records end in CR LF")

    challenge_options = command(ingest_challenge)
    challenge_options.add_argument("folder", help="folder of .psv files")
    challenge_options.add_argument(
        "site", help="name of the hospital that they come from"
    )
    challenge_options.add_argument(
        "output", help="new folder for the table and the quarantine"
    )

    job_options = command(job)
    job_options.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'jobs'"
    )
    _add_source_arguments(job_options).add_argument(
        "--save", metavar="FOLDER", help="store the whole result in a new folder"
    )
    commands.add_parser("jobs", help="List the batch jobs.").set_defaults(run=None)
    return parser


def extract(spark: SparkSession, options: Namespace) -> None:
    """Run the whole extraction, and print its checks and reports."""
    store = StageStore(spark, options.output, options.resume)
    for result in run_extraction(
        options.sources, store, *_load_definition(spark, options)
    ):
        print(f"{result.name}: {'kept' if result.reused else 'stored'}")
        if result.name.startswith(("check_", "report_")):
            result.frame.show(truncate=60)
        if result.name == "sepsis_dataset" and options.publish_as:
            publish_to_catalog(result.frame, options.publish_as)


def load_year(spark: SparkSession, options: Namespace) -> None:
    """Add or refresh the stays that ended in one or more years."""
    load_discharge_years(
        spark,
        options.sources,
        options.years,
        options.output,
        *_load_definition(spark, options),
    )


def merge_late(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of late rows into a stored dataset; without a batch, store the first version."""
    sources = open_sources(spark, options.sources)
    number = 0
    arrived = {name: sources[name] for name in FEEDS}
    if options.batch:
        number = int(options.batch[0])
        paths = {name: f"{options.batch[1]}/{name}.parquet" for name in FEEDS}
        arrived = {
            name: spark.read.parquet(path)
            for name, path in paths.items()
            if files.exists(spark, path)
        }
        if not arrived:
            raise SourceError(
                f"{options.batch[1]} holds none of the tables {', '.join(FEEDS)}"
            )
    dataset = MaintainedDataset(
        spark, options.output, *_load_definition(spark, options)
    )
    is_new = dataset.merge(
        number, sources["patients"], sources["admissions"], **arrived
    )
    print("merged" if is_new else "already merged")


def correct(spark: SparkSession, options: Namespace) -> None:
    """Store the dataset, or bring it in line with a feed of changes, or else with the sources as they are now."""
    dataset = CorrectableDataset(
        spark, options.output, *_load_definition(spark, options)
    )
    if options.feed:
        dataset.start(options.sources)
        print(f"applied batches: {dataset.follow(options.feed)}")
    else:
        print(f"compared tables: {dataset.reconcile(options.sources)}")
    for folder in dataset.superseded():
        print(f"superseded, to be deleted: {folder}")


def publish_study(spark: SparkSession, options: Namespace) -> None:
    """Publish the hourly and the stay table to a database, bucketed for joins by stay."""
    publish_by_stay(
        spark,
        options.sources,
        options.output,
        *_load_definition(spark, options),
        options.buckets,
    )


def harmonize_units(spark: SparkSession, options: Namespace) -> None:
    """Store all measurements in standard units, and the unusable ones in a quarantine."""
    stored = write_harmonized_events(spark, options.sources, options.output)
    print(
        f"stored {stored.table.count()} measurements, quarantined {stored.quarantine.count()}"
    )


def resolve_drugs(spark: SparkSession, options: Namespace) -> None:
    """Store the links between drug names and the exposure under resolved names, and show what was renamed."""
    names = resolve_antibiotic_names(spark, options.sources, options.output)
    names.filter(names.antibiotic != names.resolved_name).show(40, truncate=40)


def impute(spark: SparkSession, options: Namespace) -> None:
    """Store the hourly features with their gaps filled, and show the errors on hidden cells."""
    impute_hourly_features(spark, options.sources, options.output)
    spark.read.parquet(f"{options.output}/errors").orderBy("feature").show(40)


def export_challenge(spark: SparkSession, options: Namespace) -> None:
    """Write the dataset as one challenge file per stay, in place of an earlier export."""
    export_challenge_files(
        spark, options.sources, options.output, *_load_definition(spark, options)
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date from arriving Parquet files."""
    feeds = {
        table: spark.readStream.schema(SCHEMAS[table])
        .options(**FEED_OPTIONS)
        .parquet(f"{options.landing}/{table}")
        for table in STREAM_FEEDS[options.name]
    }
    settings, catalogue = _load_definition(spark, options)
    common = (options.sources, options.output, options.every)
    match options.name:
        case "dataset":
            query = panels.maintain_sepsis_dataset(feeds, *common, settings, catalogue)
        case "vitals":
            query = panels.maintain_vitals_hourly(
                feeds[CHART], *common, settings, catalogue
            )
        case "labs":
            query = panels.maintain_labs_hourly(feeds[LAB], *common, catalogue)
        case "antibiotics":
            query = panels.maintain_antibiotic_hours(
                feeds["antibiotic"], *common, settings
            )
        case "latest-vitals":
            query = panels.maintain_latest_vitals(
                feeds[CHART], *common, settings, catalogue
            )
        case "intake":
            query = monitoring.start_chart_intake(feeds[CHART], *common, catalogue)
        case "shock-alerts":
            query = monitoring.maintain_shock_alerts(
                feeds[CHART], feeds[LAB], *common, settings, catalogue
            )
        case "warnings":
            query = deterioration.maintain_open_stay_warnings(
                feeds[CHART], *common, catalogue
            )
        case _:
            query = monitoring.maintain_monitoring_sessions(
                feeds[CHART], options.output, options.every
            )
    query.awaitTermination()


def fit_baseline(spark: SparkSession, options: Namespace) -> None:
    """Fit and store the baseline risk model, and print its terms."""
    sepsis_risk_logistic(spark, options.sources, options.model).show(40)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score arriving dataset hours with a stored baseline model."""
    hours = (
        spark.readStream.schema(dataset_schema())
        .options(**FEED_OPTIONS)
        .parquet(options.landing)
    )
    monitoring.start_risk_scoring(
        hours, options.model, options.output, options.every
    ).awaitTermination()


def ingest_labs(spark: SparkSession, options: Namespace) -> None:
    """Load a CSV dump of laboratory results."""
    stored = ingest_lab_csv(
        spark, options.dump, options.output, "\r\n" if options.crlf else "\n"
    )
    print(
        f"stored {stored.table.count()} records, quarantined {stored.quarantine.count()}"
    )


def ingest_challenge(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of challenge files."""
    stored = ingest_challenge_folder(
        spark, options.folder, options.site, options.output
    )
    print(
        f"stored {stored.table.count()} lines, quarantined {stored.quarantine.count()}"
    )


def job(spark: SparkSession, options: Namespace) -> None:
    """Run one batch job, and show its first rows or store its result."""
    result = JOBS[options.name](spark, options.sources)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(40, truncate=40)


def _add_source_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "sources", help="folder with one <table>.parquet per source table"
    )
    parser.add_argument(
        "--database",
        action="store_true",
        help="'sources' names a database of the catalog",
    )
    return parser


def _add_definition_arguments(
    parser: ArgumentParser, output: str = "folder for the results"
) -> ArgumentParser:
    _add_source_arguments(parser).add_argument("output", help=output)
    parser.add_argument(
        "--fix-pressures",
        action="store_true",
        help="exchange the items of 'map' and 'dbp'",
    )
    for setting in fields(Settings):
        flag = f"--{setting.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=setting.type,
            default=setting.default,
            metavar="N",
            help="default: %(default)s",
        )
    return parser


def _load_definition(
    spark: SparkSession, options: Namespace
) -> tuple[Settings, FeatureCatalogue]:
    """The thresholds from the options, and the feature rules that come with the sources."""
    catalogue = load_catalogue(spark, options.sources)
    settings = Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )
    return settings, (
        catalogue.exchanging("map", "dbp") if options.fix_pressures else catalogue
    )
