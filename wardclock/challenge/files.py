"""Reads and writes the challenge's files: one pipe-separated file per patient, with a header and a line per hour."""

import re
import uuid
from collections.abc import Iterator
from datetime import timedelta

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import FEATURES, FeatureCatalogue
from wardclock.functions import to_hour_index
from wardclock.operators.joins import expand_to_hours
from wardclock.plans.extraction import (
    accept_onsets,
    icu_cohort,
    is_positive_hour,
    sepsis_dataset,
)
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import IngestResult, Location, read_source
from wardclock.storage.files import to_arrow_uri, replacing, write_bytes
from wardclock.storage.workspace import new_folder

# The 41 field names, in file order.
HEADER = (
    "HR|O2Sat|Temp|SBP|MAP|DBP|Resp|EtCO2|BaseExcess|HCO3|FiO2|pH|PaCO2|SaO2|AST|BUN|Alkalinephos|Calcium|"
    "Chloride|Creatinine|Bilirubin_direct|Glucose|Lactate|Magnesium|Phosphate|Potassium|Bilirubin_total|"
    "TroponinI|Hct|Hgb|PTT|WBC|Fibrinogen|Platelets|Age|Gender|Unit1|Unit2|HospAdmTime|ICULOS|SepsisLabel"
)
SEPARATOR = "|"
MISSING = "NaN"
SUFFIX = ".psv"
FIELDS = tuple(HEADER.lower().split(SEPARATOR))
LINE_ID_COLUMNS = ("file_name", "line_no", "site")

# The challenge stores FiO2 as a fraction; the dataset stores it as a percentage.
FIO2_PERCENT_PER_FRACTION = 100

_INTEGER_FIELDS = {"age", "gender", "unit1", "unit2", "iculos", "sepsislabel"}
_SEPARATOR_PATTERN = re.escape(SEPARATOR)
_VALUE_PATTERN = rf"(?:{MISSING}|-?[0-9]++(?:\.[0-9]++)?){_SEPARATOR_PATTERN}"
_LINE_PATTERN = rf"\A(?:{_VALUE_PATTERN}){{{len(FIELDS) - 1}}}[01]\z"


def load_challenge_files(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Load the ``challenge_files`` table, quarantine malformed files and lines, and return the typed table."""
    files = read_source(spark, folder, "challenge_files")
    return ingest_challenge_files(files, output or new_folder(spark, "challenge")).table


def ingest_challenge_folder(
    spark: SparkSession, folder: str, site: str, output: str
) -> IngestResult:
    """Load a folder of one site's challenge files into a typed table and a quarantine under ``output``."""
    raw_files = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{SUFFIX}")
    files = raw_files.select(
        "_metadata.file_name",
        F.lit(site).alias("site"),
        F.col("value").alias("file_text"),
    )
    return ingest_challenge_files(files, output)


def ingest_challenge_files(files: DataFrame, output: str) -> IngestResult:
    """Write valid lines to a typed table, and quarantine each rejected file or line with its ``reason``."""
    is_valid = F.col("reason").isNull()
    # Write valid and quarantined rows as partitions of one output, so they are parsed once and committed atomically.
    routed = parse_lines(files).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "destination": F.when(is_valid, "table").otherwise("quarantine"),
        }
    )
    routed.write.partitionBy("destination").parquet(output)

    written = files.sparkSession.read.schema(routed.schema).parquet(output)
    return IngestResult(
        table=written.filter(F.col("destination") == "table").select(
            *LINE_ID_COLUMNS, *FIELDS
        ),
        quarantine=written.filter(F.col("destination") == "quarantine").select(
            *LINE_ID_COLUMNS, "reason", "line"
        ),
    )


def parse_challenge_hours(files: DataFrame) -> DataFrame:
    """Parse challenge files and return the valid lines in the dataset's units, without writing any output."""
    valid_rows = (
        parse_lines(files).filter(F.col("reason").isNull()).drop("line", "reason")
    )
    return valid_rows.withColumn("fio2", F.col("fio2") * FIO2_PERCENT_PER_FRACTION)


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty data ``line`` into a row with its 41 typed fields or a rejection ``reason``.

    Whitespace is not trimmed. A file with an invalid header is rejected entirely and yields one row for its first line.
    """

    def strip_carriage_return(text: Column) -> Column:
        return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
            text
        )

    first_line = F.substring_index("file_text", "\n", 1)
    has_header = F.col("has_header")
    line = F.col("line")
    raw_lines = F.when(has_header, F.split("file_text", "\n")).otherwise(
        F.array(first_line)
    )
    rejection_reason = (
        F.when(~has_header, "bad_header")
        .when(line.rlike(_LINE_PATTERN), None)
        .when(
            F.size(F.split(line, _SEPARATOR_PATTERN)) != len(FIELDS),
            "wrong_field_count",
        )
        .when(~F.substring_index(line, SEPARATOR, -1).isin("0", "1"), "bad_label")
        .otherwise("not_a_number")
    )
    parsed_values = F.when(
        F.col("reason").isNull(),
        F.split(line, _SEPARATOR_PATTERN).cast("array<double>"),
    )
    fields = (
        F.nanvl(F.get("numbers", position), F.lit(None)).alias(name)
        for position, name in enumerate(FIELDS)
    )
    return (
        files.withColumn("has_header", strip_carriage_return(first_line) == HEADER)
        .select(
            "file_name",
            "site",
            "has_header",
            F.posexplode(raw_lines).alias("position", "line"),
        )
        .filter(~has_header | ((F.col("position") > 0) & ~line.isin("", "\r")))
        .withColumns(
            {"line_no": F.col("position") + 1, "line": strip_carriage_return(line)}
        )
        .withColumn("reason", rejection_reason)
        .withColumn("numbers", parsed_values)
        .select(*LINE_ID_COLUMNS, "line", "reason", *fields)
        .withColumn("sepsislabel", F.col("sepsislabel").cast("int"))
    )


def export_challenge_files(
    spark: SparkSession,
    folder: Location,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    catalogue: FeatureCatalogue | None = None,
) -> DataFrame:
    """Export one challenge file per stay of the dataset, then read the files back into a DataFrame.

    The format requires a line for every hour, so gaps are filled with rows that have a label but no measurements.
    In this format, ``iculos`` is a running count of hours and ``hospadmtime`` is relative to ICU admission.
    """
    cohort = icu_cohort(spark, folder, settings)
    output_dir = output or new_folder(spark, "export")
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort, settings)
    dataset = sepsis_dataset(
        spark, folder, settings, catalogue, cohort=cohort, with_antibiotics=False
    )

    stay_window = Window.partitionBy("stay_id").orderBy("hour")
    intervals = (
        dataset.join(cohort.select("stay_id", "icu_intime"), "stay_id")
        .join(onsets.select("stay_id", "sepsis_time"), "stay_id", "left")
        .withColumns(
            {
                "first_hour": F.first("hour").over(stay_window),
                "before_next": F.coalesce(
                    F.lead("hour").over(stay_window) - timedelta(hours=1), "hour"
                ),
                "fio2": F.col("fio2") / FIO2_PERCENT_PER_FRACTION,
            }
        )
        .withColumnRenamed("hour", "measured_hour")
        .withColumn("features", F.struct(*FEATURES))
        .drop(*FEATURES)
    )
    hourly_rows = expand_to_hours(
        intervals, "measured_hour", "before_next"
    ).withColumns(
        {
            "features": F.when(
                F.col("hour") == F.col("measured_hour"), F.col("features")
            ),
            "gender": F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0),
            "hospadmtime": 0 - F.col("hospadmtime"),
            "iculos": (to_hour_index("hour") - to_hour_index("first_hour") + 1).cast(
                "int"
            ),
            "sepsislabel": F.when(
                is_positive_hour(settings.lead_hours, settings.warmup_hours), 1
            ).otherwise(0),
        }
    )
    write_challenge_files(hourly_rows.select("*", "features.*"), output_dir)

    schema = ", ".join(
        f"`{field}` {'int' if field in _INTEGER_FIELDS else 'double'}"
        for field in FIELDS
    )
    lines = spark.read.csv(
        output_dir,
        schema=schema,
        sep=SEPARATOR,
        nullValue=MISSING,
        header=True,
        mode="FAILFAST",
    )
    return lines.select("_metadata.file_name", "*")


def write_challenge_files(hourly_rows: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one file per ``stay_id``. ``hourly_rows`` must contain the challenge's ``FIELDS``.

    Spark's writers cannot set file names, so each file's contents are built in the JVM and written as one buffer.
    Tasks write to a hidden temporary file and then move it into place, which makes retries idempotent.
    """
    spark = hourly_rows.sparkSession
    line = F.array_join(
        F.transform(F.array(*FIELDS), plain_decimal), SEPARATOR, MISSING
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("iculos", line.alias("line"))))[
        "line"
    ]
    contents = hourly_rows.groupBy("stay_id").agg(
        F.concat_ws("\n", F.lit(HEADER), sorted_lines, F.lit("")).alias("text")
    )

    with replacing(spark, output_dir, holds=f"*{SUFFIX}") as staging_dir:
        staging_uri = to_arrow_uri(spark, staging_dir)

        def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
            file_system, folder = FileSystem.from_uri(staging_uri)
            file_system.create_dir(folder)
            for batch in batches:
                for stay_id, text in zip(
                    batch["stay_id"].to_pylist(), batch["text"], strict=True
                ):
                    temp_path = f"{folder}/.{stay_id}-{uuid.uuid4().hex}"
                    with file_system.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    file_system.move(temp_path, f"{folder}/{stay_id}{SUFFIX}")
            return iter(())

        contents.mapInArrow(write_partition, "written int").write.format("noop").mode(
            "append"
        ).save()
        write_bytes(spark, f"{staging_dir}/_SUCCESS", b"")


def plain_decimal(number: Column) -> Column:
    """Format a finite double without scientific notation, keeping enough digits for an exact round trip."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    point_position = F.substring_index(text, "E", -1).cast("int") + 1
    below_one = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -point_position), digits
    )
    decimals = F.when(
        F.length(digits) > point_position, F.substr(digits, point_position + 1)
    )
    above_one = F.concat(
        sign, F.concat_ws(".", F.rpad(digits, point_position, "0"), decimals)
    )
    return (
        F.when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .when(text.contains("E-"), below_one)
        .when(text.contains("E"), above_one)
        .otherwise(text)
    )
