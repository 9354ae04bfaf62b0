"""Helpers for building small sets of source tables. All patients, drug orders and files are synthetic test data."""

import math
import random
from collections import defaultdict
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardclock.catalogue import CHART, LAB, STANDARD_RULES, FeatureRule
from wardclock.challenge.files import FIELDS, HEADER
from wardclock.sources.tables import COLUMN_TYPES

HEART_RATE = 220045
CELSIUS = 223762
FAHRENHEIT = 223761
SYSTOLIC = 220050
LACTATE = 50813

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# New York's DST transition skips from 02:00 to 03:00 on this date, which must not affect wall-clock arithmetic.
BASE_DATE = datetime(2150, 3, 8)
BASE_EPOCH_DAY = (BASE_DATE - datetime(1970, 1, 1)).days
Time = str | datetime | None


def timestamp_at(time: Time, day: int = 0) -> datetime | None:
    """Parse a time such as '08:30' on ``BASE_DATE`` plus ``day`` days. Non-string values are returned unchanged."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(f"{BASE_DATE:%Y-%m-%d} {time}") + timedelta(days=day)


def make_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'stay_id bigint, value double'."""
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        make_arrow_table(
            columns, [dict(zip(columns, row, strict=True)) for row in rows]
        ),
        schema,
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the scan's output row count. ``df`` must have a single scan and must already have been collected."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_files(directory: Path, pattern: str) -> None:
    """Overwrite the matching files with invalid bytes, so that any job that reads one of them fails."""
    bytes_written = [
        path.write_bytes(b"not parquet") for path in directory.glob(pattern)
    ]
    assert bytes_written


class HospitalBuilder:
    """Collects source rows and writes them as Parquet tables."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.tables["feature_rules"] = [asdict(rule) for rule in STANDARD_RULES]

    def add(self, table: str, **row: object) -> None:
        types = COLUMN_TYPES[table]
        self.tables[table].append(
            {
                name: timestamp_at(v) if types[name] == "timestamp_ntz" else v
                for name, v in row.items()
            }
        )

    def admit(
        self,
        stay_id: int,
        intime: Time,
        outtime: Time,
        age: int = 50,
        gender: str = "F",
        unit: str | None = "MICU",
    ) -> None:
        """Add a patient, an admission at 06:00 and an ICU stay that all share the same id."""
        self.add(
            "patients",
            subject_id=stay_id,
            gender=gender,
            anchor_age=age - 2,
            anchor_year=BASE_DATE.year - 2,
        )
        self.add(
            "admissions",
            hadm_id=stay_id,
            subject_id=stay_id,
            admittime="06:00",
            hospital_expire_flag=0,
        )
        self.add(
            "icustays",
            stay_id=stay_id,
            subject_id=stay_id,
            hadm_id=stay_id,
            first_careunit=unit,
            intime=intime,
            outtime=outtime,
        )

    def chart(
        self,
        stay_id: int,
        time: Time,
        item_id: int,
        value: float | None,
        stored: Time = None,
        **columns: object,
    ) -> None:
        ids = {"stay_id": stay_id, "subject_id": stay_id}
        self.add(
            CHART,
            **ids,
            charttime=time,
            itemid=item_id,
            valuenum=value,
            storetime=stored,
            **columns,
        )

    def lab(
        self,
        stay_id: int,
        time: Time,
        item_id: int,
        value: float | None,
        **columns: object,
    ) -> None:
        ids = {
            "labevent_id": len(self.tables[LAB]),
            "subject_id": stay_id,
            "hadm_id": stay_id,
        }
        self.add(
            LAB,
            **{
                **ids,
                "charttime": time,
                "itemid": item_id,
                "valuenum": value,
                **columns,
            },
        )

    def order(
        self, stay_id: int | None, drug: str | None, start: Time, stop: Time
    ) -> None:
        self.add(
            "antibiotic",
            stay_id=stay_id,
            subject_id=stay_id,
            antibiotic=drug,
            starttime=start,
            stoptime=stop,
        )

    def suspect(
        self,
        stay_id: int,
        suspicion_time: Time,
        sofa_time: Time,
        confirmed: bool | None = True,
    ) -> None:
        times = {"suspected_infection_time": suspicion_time, "sofa_time": sofa_time}
        self.add(
            "sepsis3",
            stay_id=stay_id,
            subject_id=stay_id,
            **times,
            sofa_score=2 + stay_id % 3,
            sepsis3=confirmed,
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for table, columns in COLUMN_TYPES.items():
            pq.write_table(
                make_arrow_table(columns, self.tables[table]),
                output_dir / f"{table}.parquet",
            )
        return str(output_dir)


DRUGS = [
    "Alfa",
    "alfa",
    "Alfa ",
    "Beta",
    "Alfa; Beta",
    "",
    None,
    "Ünicode",
    "Ａ wide",
    "\U0001d400 astral",
]
UNITS = ["MICU", "SICU", "MICU/SICU", "TSICU", "micu", "CCU", "", None]
MICROSECOND = timedelta(microseconds=1)


def make_random_hospital(seed: int, num_patients: int = 45) -> HospitalBuilder:
    """Generate random edge-case tables: boundary values, nulls, duplicates, orphans, non-finite values, unusual names."""
    rng = random.Random(seed)
    hospital = HospitalBuilder()
    for subject_id in range(num_patients):
        if rng.random() < 0.95:
            age = rng.choice(
                [
                    None,
                    15,
                    16,
                    17,
                    18,
                    44,
                    45,
                    64,
                    65,
                    79,
                    80,
                    89,
                    90,
                    *range(20, 88, 3),
                ]
            )
            gender = rng.choice(["M", "F", "M", "F", "m", None])
            hospital.add(
                "patients",
                subject_id=subject_id,
                gender=gender,
                anchor_age=age,
                anchor_year=BASE_DATE.year,
            )
        admittime = rng.choice(
            [BASE_DATE, datetime(2150, 11, 1), datetime(2151, 1, 1)]
        ) - timedelta(hours=14)
        if rng.random() < 0.95:
            dischtime = (
                admittime + timedelta(days=subject_id % 5) if subject_id % 11 else None
            )
            outcome = {
                "dischtime": dischtime,
                "hospital_expire_flag": rng.choice([0, 0, 1, None]),
            }
            outcome["admission_type"] = "urgent" if subject_id % 6 else "observation"
            hospital.add(
                "admissions",
                hadm_id=subject_id,
                subject_id=subject_id,
                admittime=admittime,
                **outcome,
            )
        intime = admittime + timedelta(
            minutes=rng.choice([-30, 0, 60, 95]), microseconds=rng.choice([0, 0, 1])
        )
        for index in range(rng.choice([1, 1, 2, 3])):
            outtime = intime + timedelta(
                hours=rng.choice([-1, 7.99, 8, 12, 20.5, 24, 30, 30, 55, 55])
            )
            _add_stay(
                rng, hospital, 10 * subject_id + index, subject_id, intime, outtime
            )
            intime = outtime + timedelta(hours=rng.choice([-3, 0, 2]))
    hospital.chart(9999, "08:00", HEART_RATE, 80)
    hospital.suspect(9999, "08:00", "09:00")
    hospital.order(9999, "Alfa", "08:00", None)
    for row in (*hospital.tables["antibiotic"], *hospital.tables["sepsis3"]):
        row["subject_id"] = (row["stay_id"] or 0) // 10
    for rule in STANDARD_RULES[::2]:
        label = rng.choice([rule.feature, None])
        unit = rng.choice([None, " MMHG", ""])
        hospital.add(
            "item_dictionary", itemid=rule.itemid, item_label=label, unitname=unit
        )
    for index in range(25):
        hospital.add(
            "challenge_files",
            file_name=f"p{index}.psv",
            site="a",
            file_text=_random_challenge_text(rng),
        )
    return hospital


def _add_stay(
    rng: random.Random,
    hospital: HospitalBuilder,
    stay_id: int,
    subject_id: int,
    intime: datetime,
    outtime: datetime,
) -> None:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def shift_with_jitter(time: datetime, *hours: float) -> datetime:
        return (
            time
            + timedelta(hours=rng.choice(hours))
            + rng.choice([-1, 0, 0, 0, 1]) * MICROSECOND
        )

    def sample_timestamp() -> datetime:
        num_intervals = max((outtime - intime) // timedelta(minutes=20), 1)
        grid_time = intime.replace(minute=0, microsecond=0) + rng.randrange(
            -2, num_intervals + 3
        ) * timedelta(minutes=20)
        return shift_with_jitter(rng.choice([intime, outtime, *[grid_time] * 12]), 0)

    def make_event(table: str) -> dict:
        rules = [rule for rule in STANDARD_RULES if rule.linksto == table]
        rule = rng.choice(
            rules + [rule for rule in rules if rule.feature in ("sbp", "lactate")] * 4
        )
        time = sample_timestamp()
        return {
            "charttime": time,
            "storetime": maybe_null(shift_with_jitter(time, -1, 0, 0, 0, 1 / 3, 2, 30)),
            "itemid": rng.choice([rule.itemid] * 30 + [1, HEART_RATE, LACTATE]),
            "valuenum": maybe_null(_random_value(rng, rule)),
            "valueuom": rng.choice(["mmHg", "MMHG ", " ", "\tmmHg", "°F", None]),
            "subject_id": subject_id,
        }

    bounds = {"intime": maybe_null(intime), "outtime": maybe_null(outtime)}
    unit = rng.choice(UNITS)
    hospital.add(
        "icustays",
        stay_id=stay_id,
        subject_id=subject_id,
        hadm_id=subject_id,
        first_careunit=unit,
        **bounds,
    )
    for _ in range(rng.choice([0, 1, 60, 250, 250])):
        chart_event = make_event(CHART)
        for _ in range(rng.choice([1, 1, 1, 2])):
            hospital.add(CHART, stay_id=stay_id, **chart_event)
    for _ in range(rng.choice([0, 30, 120])):
        lab_event = make_event(LAB)
        lab_event["charttime"] = maybe_null(lab_event["charttime"])
        hadm_id = rng.choice([subject_id] * 10 + [None, subject_id + 1])
        hospital.add(
            LAB,
            labevent_id=len(hospital.tables[LAB]),
            specimen_id=1,
            hadm_id=hadm_id,
            **lab_event,
        )
    for _ in range(rng.choice([0, 3, 9])):
        start = rng.choice(
            [sample_timestamp(), sample_timestamp(), shift_with_jitter(intime, -24)]
        )
        stop = rng.choice(
            [
                None,
                shift_with_jitter(intime, 0),
                *[shift_with_jitter(start, -2, -0.1, 0, 1, 3, 7, 30)] * 4,
            ]
        )
        for _ in range(rng.choice([1, 1, 2])):
            hospital.order(
                maybe_null(stay_id), rng.choice(DRUGS), maybe_null(start), stop
            )
    if rng.random() < 0.8:
        suspicion_time = shift_with_jitter(intime, 1, 4, 6, 8, 15.5, 28, 28, 50)
        sofa_time = shift_with_jitter(suspicion_time, -48, -24, -1, 0, 0, 2, 2, 12, 24)
        confirmed = rng.choice([True] * 10 + [False, None])
        hospital.suspect(
            stay_id, maybe_null(suspicion_time), maybe_null(sofa_time), confirmed
        )


def _random_value(rng: random.Random, rule: FeatureRule) -> float:
    low, high = rule.valid_low, rule.valid_high
    if rng.random() < 0.15:
        return rng.choice(
            [
                low,
                high,
                low - 0.01,
                high + 0.01,
                0.0,
                -0.0,
                1e-5,
                999999,
                math.nan,
                math.inf,
            ]
        )
    return round(rng.triangular(low, high, low), rng.choice([0, 1, 4]))


def make_challenge_line(**values: object) -> str:
    """Build a pipe-delimited data line. Unspecified fields default to NaN, except the label, which defaults to 0."""
    return "|".join(
        str({"sepsislabel": 0, **values}.get(name, "NaN")) for name in FIELDS
    )


def _random_challenge_text(rng: random.Random) -> str:
    age = rng.choice([30, 44.6, 45, 70, 85, "NaN"])
    gender = rng.choice([0, 1, "NaN"])
    lines = [rng.choice([HEADER] * 10 + [HEADER.lower(), ""])]
    for _ in range(rng.randrange(12)):
        heart_rate = rng.choice(
            [*range(60, 130, 5), "-0.5", "1e2", " 80", "nan", "8.", "٨"]
        )
        label = rng.choice([0, 0, 1, "NaN"])
        line = make_challenge_line(
            hr=heart_rate, fio2=0.29, age=age, gender=gender, sepsislabel=label
        )
        lines.append(rng.choice([line] * 8 + ["", line[:30], line + "|0", line + "\r"]))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
