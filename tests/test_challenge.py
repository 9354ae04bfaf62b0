"""Tests for parsing, exporting and comparing against the challenge files."""

import pytest
from pyspark.sql import functions as F

from tests.hospitals import (
    HEART_RATE,
    HospitalBuilder,
    timestamp_at,
    make_challenge_line,
    frame,
    collect_sorted_rows,
)
from wardclock.challenge.comparison import (
    compute_alarm_utility,
    compare_distributions,
    compute_raking_weights,
)
from wardclock.challenge.files import (
    HEADER,
    export_challenge_files,
    ingest_challenge_files,
    ingest_challenge_folder,
    write_challenge_files,
)


def test_bad_files_and_lines_are_quarantined_with_a_reason(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    valid_line = make_challenge_line(hr=80)
    invalid_lines = [
        valid_line[:20],
        make_challenge_line(sepsislabel="NaN"),
        make_challenge_line(hr="1e2"),
        valid_line + "\r",
    ]
    lines = [HEADER, valid_line, "", valid_line, *invalid_lines]
    file_texts = {
        "a": "\r\n".join(lines) + "\r\n",
        "empty": "",
        "headless": valid_line,
        "only_header": HEADER,
    }
    files_df = frame(
        spark,
        "file_name string, file_text string, site string",
        [(*file, "a") for file in file_texts.items()],
    )
    result = ingest_challenge_files(files_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        result.table.select("file_name", "line_no", "hr", "temp")
    ) == [("a", 2, 80, None), ("a", 4, 80, None)]
    assert collect_sorted_rows(
        result.quarantine.select("file_name", "line_no", "reason")
    ) == [
        ("a", 5, "wrong_field_count"),
        ("a", 6, "bad_label"),
        ("a", 7, "not_a_number"),
        ("a", 8, "bad_label"),
        ("empty", 1, "bad_header"),
        ("headless", 1, "bad_header"),
    ]


def test_export_fills_gaps_round_trips_and_overwrites_previous_export(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "06:00:01", "20:00", gender="M")
    hospital.chart(1, "10:00", 223835, 29)
    hospital.lab(1, "10:30", 51002, 0.00002)
    hospital.chart(1, "12:00", HEART_RATE, 80.5)
    hospital.suspect(1, "17:00", "17:00")
    single_stay_dir = hospital.write(tmp_path / "one")
    export_dir = tmp_path / "my export"
    hospital.admit(2, "08:00", "20:00")
    hospital.chart(2, "10:00", HEART_RATE, 60)
    export_challenge_files(spark, hospital.write(tmp_path / "two"), str(export_dir))
    exported_df = export_challenge_files(spark, single_stay_dir, str(export_dir))

    stay_fields = {
        "age": 50,
        "gender": 1,
        "unit1": 1,
        "unit2": 0,
        "hospadmtime": "-0.0002777777777777778",
    }
    assert (export_dir / "1.psv").read_text().splitlines() == [
        HEADER,
        make_challenge_line(**stay_fields, iculos=1, fio2=0.29, troponini="0.000020"),
        make_challenge_line(**stay_fields, iculos=2, sepsislabel=1),
        make_challenge_line(**stay_fields, iculos=3, sepsislabel=1, hr=80.5),
    ]
    assert collect_sorted_rows(exported_df.select("file_name").distinct()) == [
        ("1.psv",)
    ]

    failing_df = exported_df.withColumn(
        "stay_id", F.raise_error("lost executor").cast("bigint")
    )
    with pytest.raises(Exception, match="lost executor"):
        write_challenge_files(failing_df, str(export_dir))
    assert [path.name for path in export_dir.rglob("*.psv")] == ["1.psv"]
    ingested = ingest_challenge_folder(
        spark, str(export_dir), "own", f"{tmp_path}/loaded"
    )
    assert (ingested.table.count(), ingested.quarantine.count()) == (3, 0)


def test_distribution_comparison_of_shifted_constant_and_absent_features(spark):
    schema = "shifted double, constant double, absent double"
    dataset_df = frame(
        spark, schema, [(value, 0.1, None) for value in (1.0, 2.0, 2.0, 3.0000001)]
    )
    challenge_df = frame(
        spark, schema, [(value, 0.3, 1.0) for value in (2.0, 3.0, 3.0, 4.0)]
    )
    absent, constant, shifted = collect_sorted_rows(
        compare_distributions(
            dataset_df, challenge_df, ["shifted", "constant", "absent"]
        )
    )
    assert absent[1:] == (0, 4, None, 1.0, None, None)
    assert constant[1:] == pytest.approx((4, 4, 0.1, 0.3, None, 1.0))
    assert shifted[1:] == pytest.approx((4, 4, 2.0, 3.0, -(2**0.5), 0.5))


def test_utility_is_one_for_ideal_alarms_zero_for_none_and_penalizes_false_alarms(
    spark,
):
    onsets_df = frame(
        spark, "stay_id bigint, sepsis_time timestamp_ntz", [(1, timestamp_at("15:00"))]
    )
    score_rows = [
        (stay_id, timestamp_at(f"{hour:02}:00"), int(stay_id == 1 and 3 <= hour <= 18))
        for stay_id in (1, 2)
        for hour in range(24)
    ]
    scores_df = frame(
        spark, "stay_id bigint, hour timestamp_ntz, score int", score_rows
    )
    always_alarm, ideal_alarm, never_alarm = collect_sorted_rows(
        compute_alarm_utility(scores_df, onsets_df, "score", thresholds=[0, 1, 2])
    )
    assert ideal_alarm[1:] == pytest.approx((16, 15, 17.5, 1))
    assert never_alarm[1:] == (0, 0, 0, 0)
    assert always_alarm[1:4] == pytest.approx((48, 15, 17.5 - 27 * 0.05))


def test_raking_matches_both_target_marginals():
    cell_counts = {(True, 1): 10, (True, 2): 30, (False, 1): 40, (False, 2): 20}
    weights = compute_raking_weights(
        cell_counts, {(True, 1): 6, (True, 2): 1, (False, 2): 3}
    )
    assert sum(
        cell_counts[key] * weights[key] for key in cell_counts if key[0]
    ) == pytest.approx(70, abs=1e-3)
    assert sum(
        cell_counts[key] * weights[key] for key in cell_counts if key[1] == 1
    ) == pytest.approx(60)


def test_raking_does_not_reweight_categories_without_a_target():
    assert compute_raking_weights({(True, 1): 5, (False, 4): 5}, {(True, 1): 2}) == {
        (True, 1): 2.0,
        (False, 4): 1.0,
    }
    assert compute_raking_weights({(True, 1): 5}, {}) == {(True, 1): 1.0}
