"""Source table schemas, schema validation, and ingestion of laboratory CSV dumps."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.session import run_concurrently
from wardclock.storage import files
from wardclock.storage.catalog import replacing_tables

# A folder containing `<table>.parquet` for each table, or a mapping from each table to a catalog name or DataFrame.
Location = str | Mapping[str, str | DataFrame]

TIMESTAMP_TYPE = "timestamp_ntz"

# The declared type of every column read by any job.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "icustays": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "first_careunit": "string",
        "intime": TIMESTAMP_TYPE,
        "outtime": TIMESTAMP_TYPE,
    },
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "int",
        "anchor_year": "int",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": TIMESTAMP_TYPE,
        "dischtime": TIMESTAMP_TYPE,
        "admission_type": "string",
        "hospital_expire_flag": "int",
    },
    "chartevents": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "charttime": TIMESTAMP_TYPE,
        "storetime": TIMESTAMP_TYPE,
        "itemid": "bigint",
        "valuenum": "double",
        "valueuom": "string",
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "specimen_id": "bigint",
        "charttime": TIMESTAMP_TYPE,
        "storetime": TIMESTAMP_TYPE,
        "itemid": "bigint",
        "valuetext": "string",
        "valuenum": "double",
        "valueuom": "string",
        "remarks": "string",
    },
    "antibiotic": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "antibiotic": "string",
        "starttime": TIMESTAMP_TYPE,
        "stoptime": TIMESTAMP_TYPE,
    },
    "sepsis3": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "suspected_infection_time": TIMESTAMP_TYPE,
        "sofa_time": TIMESTAMP_TYPE,
        "sofa_score": "int",
        "sepsis3": "boolean",
    },
    "feature_rules": {
        "itemid": "bigint",
        "linksto": "string",
        "panel": "string",
        "feature": "string",
        "valid_low": "double",
        "valid_high": "double",
        "fahrenheit": "boolean",
    },
    "item_dictionary": {
        "itemid": "bigint",
        "item_label": "string",
        "unitname": "string",
    },
    "challenge_files": {"file_name": "string", "site": "string", "file_text": "string"},
}

# The same schemas as DDL strings for Spark's readers.
SCHEMAS = {
    table: ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    for table, columns in COLUMN_TYPES.items()
}

# The required columns of the extraction's seven source tables.
REQUIRED_COLUMNS = {
    "icustays": [
        "stay_id",
        "subject_id",
        "hadm_id",
        "first_careunit",
        "intime",
        "outtime",
    ],
    "patients": ["subject_id", "gender", "anchor_age", "anchor_year"],
    "admissions": ["hadm_id", "admittime"],
    "chartevents": ["stay_id", "charttime", "itemid", "valuenum"],
    "labevents": ["subject_id", "hadm_id", "charttime", "itemid", "valuenum"],
    "antibiotic": ["stay_id", "antibiotic", "starttime", "stoptime"],
    "sepsis3": ["stay_id", "suspected_infection_time", "sofa_time", "sepsis3"],
}

# Narrower types that can be losslessly upcast to each declared type. Time-zone-aware timestamps are
# excluded because their wall-clock time would depend on the session time zone.
_SAFE_UPCASTS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}

# RFC 4180 CSV in UTF-8: a header row, quotes escaped by doubling, multiline quoted fields, and no trimming.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


class SourceError(ValueError):
    """Raised when a source table is missing, lacks a column or has a column of an incompatible type."""


class IngestResult(NamedTuple):
    """The valid and quarantined records of a load, read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def load_sources(spark: SparkSession, location: Location) -> DataFrame:
    """Validate the extraction's seven source tables and report row and null counts for each required column."""
    reports = []
    for table_name, df in open_sources(spark, location).items():
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for name, dtype in df.dtypes
        ]
        reports.append(
            df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))
        )
    return reduce(DataFrame.union, reports)


def open_sources(spark: SparkSession, location: Location) -> dict[str, DataFrame]:
    """Return the seven source tables by name, without reading any rows. Raise ``SourceError`` if one is invalid."""

    def open_table(name: str) -> DataFrame:
        return read_source(spark, location, name).select(REQUIRED_COLUMNS[name])

    # Listing files and reading Parquet footers is I/O-bound, so open the tables concurrently.
    tables = run_concurrently(
        spark, [partial(open_table, name) for name in REQUIRED_COLUMNS]
    )
    return dict(zip(REQUIRED_COLUMNS, tables, strict=True))


def read_source(
    spark: SparkSession, location: Location, table: str, *also_required: str
) -> DataFrame:
    """Lazily load a source table and apply ``with_declared_types``. Raise ``SourceError`` if missing or invalid."""
    path = f"{location}/{table}.parquet" if isinstance(location, str) else None
    try:
        source = spark.read.parquet(path) if path else location[table]
        return with_declared_types(
            spark.table(source) if isinstance(source, str) else source,
            table,
            *also_required,
        )
    except (KeyError, AnalysisException) as error:
        raise SourceError(
            f"table {table} cannot be read from {path or location.get(table, 'the catalog')}"
        ) from error


def has_source(spark: SparkSession, location: Location, table: str) -> bool:
    """Return whether ``table`` exists in ``location``."""
    return (
        table in location
        if isinstance(location, Mapping)
        else files.exists(spark, f"{location}/{table}.parquet")
    )


def database_sources(spark: SparkSession, database: str) -> dict[str, str]:
    """Map each source table that exists in ``database`` to its qualified catalog name."""
    return {
        table: f"{database}.{table}"
        for table in COLUMN_TYPES
        if spark.catalog.tableExists(f"{database}.{table}")
    }


def register_sources(spark: SparkSession, folder: str, database: str) -> dict[str, str]:
    """Validate the source tables in ``folder`` and register them in ``database``, with ``feature_rules`` if present.

    The tables are external, so no files are copied. Existing tables with the same names are renamed as backups.
    """
    tables = [
        *open_sources(spark, folder),
        *["feature_rules"] * has_source(spark, folder, "feature_rules"),
    ]
    with replacing_tables(
        spark, [f"{database}.{table}" for table in tables]
    ) as temp_names:
        paths = [
            files.resolve_path(spark, f"{folder}/{table}.parquet")[1].toString()
            for table in tables
        ]
        actions = [
            partial(spark.catalog.createTable, *args, "parquet")
            for args in zip(temp_names, paths, strict=True)
        ]
        run_concurrently(spark, actions)
    return {table: f"{database}.{table}" for table in tables}


def with_declared_types(df: DataFrame, table: str, *also_required: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and losslessly cast its columns to the declared types.

    A required column that is missing or has an incompatible type raises a ``SourceError`` naming it. An optional
    column with an incompatible type is dropped, so only the jobs that need it fail. Undeclared columns are preserved.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    required = [*REQUIRED_COLUMNS.get(table, ()), *also_required]
    for name, dtype in COLUMN_TYPES[table].items():
        if actual_types.get(name) == dtype and name in df.columns:
            continue
        if actual_types.get(name) in {dtype, *_SAFE_UPCASTS.get(dtype, ())}:
            df = df.withColumn(name, F.col(name).cast(dtype))
        elif name in required:
            reason = (
                f"{actual_types[name]}, which cannot be loaded as {dtype}"
                if name in actual_types
                else "missing"
            )
            raise SourceError(f"{table}.{name} is {reason}")
        elif name in actual_types:
            df = df.drop(name)
    return df


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Apply ``with_declared_types`` to ``df`` and select only the required columns of ``table``."""
    return with_declared_types(df, table).select(REQUIRED_COLUMNS[table])


def ingest_lab_csv(
    spark: SparkSession, input_path: str, output_path: str, line_sep: str = "\n"
) -> IngestResult:
    """Load plain or compressed CSV files from ``input_path`` into a typed table and a quarantine under ``output_path``.

    Empty fields are read as null. Records that do not match the schema are quarantined with their ``raw_record`` text.
    A file whose header does not match the schema's columns fails the load, as its fields cannot be trusted.
    Files are parsed in parallel with one task per file, so split a large dump into many files.
    """
    parsed_df = spark.read.options(**CSV_DIALECT).csv(
        input_path,
        schema=f"{SCHEMAS['labevents']}, raw_record string",
        lineSep=line_sep,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_record",
    )
    # Write valid and quarantined records as partitions of one output, so they are parsed once and committed atomically.
    df = parsed_df.withColumn(
        "destination",
        F.when(F.col("raw_record").isNull(), "table").otherwise("quarantine"),
    )
    df.write.partitionBy("destination").parquet(output_path)

    stored_df = spark.read.schema(df.schema).parquet(output_path)
    return IngestResult(
        table=stored_df.filter(F.col("destination") == "table").select(
            *COLUMN_TYPES["labevents"]
        ),
        quarantine=stored_df.filter(F.col("destination") == "quarantine").select(
            "labevent_id", "raw_record"
        ),
    )
