"""Tests unit conversion with worked examples and drug name matching against brute force. All drugs are fictional."""

import math
import random
from itertools import combinations

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, open_duckdb
from tests.hospitals import (
    CELSIUS,
    FAHRENHEIT,
    HEART_RATE,
    SYSTOLIC,
    HospitalBuilder,
    timestamp_at,
    frame,
    collect_sorted_rows,
)
from wardclock.cleaning.drug_names import resolve_antibiotic_names
from wardclock.cleaning.units import sepsis_dataset_harmonized, write_harmonized_events
from wardclock.operators.similarity import connected_components, find_similar_pairs
from wardclock.specs import load_spec_sql

OXYGEN = 223835
BREATHS = 220210
GLUCOSE = 50931
TROPONIN = 51002
EXPECTED_UNITS = {
    CELSIUS: "°C",
    FAHRENHEIT: "°F",
    HEART_RATE: "Bpm ",
    SYSTOLIC: "mmHg",
    OXYGEN: "%",
}
EXPECTED_UNITS |= {GLUCOSE: "mg/dL", TROPONIN: "ng/mL"}


def make_hospital_with_units():
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    for item_id, unit in EXPECTED_UNITS.items():
        hospital.add("item_dictionary", itemid=item_id, unitname=unit)
    return hospital


def test_unit_conversion_outcomes(spark, tmp_path):
    cases = {
        (HEART_RATE, 80, " BPM"): ("valid", 80, "Bpm "),
        (HEART_RATE, 80, "Hz"): ("inconvertible", None, None),
        (HEART_RATE, 80, "\tbpm"): ("inconvertible", None, None),
        (HEART_RATE, 80, " "): ("no_unit", None, None),
        (BREATHS, 12, "1/min"): ("no_unit", None, None),
        (HEART_RATE, math.nan, "bpm"): ("out_of_range", None, None),
        (SYSTOLIC, 16, "KPA"): ("valid", 16, "kPa"),
        (SYSTOLIC, 75.0062, "mmHg"): ("valid", 10, "kPa"),
        (SYSTOLIC, 120, "kPa"): ("out_of_range", None, None),
        (SYSTOLIC, 120, "°C"): ("inconvertible", None, None),
        (CELSIUS, 113, "°f"): ("valid", 45, "°C"),
        (FAHRENHEIT, 30, "°C"): ("valid", 30, "°C"),
        (FAHRENHEIT, 37, "°F"): ("rescaled", 37, "°C"),
        (CELSIUS, 98.6, "°C"): ("rescaled", 37, "°C"),
        (CELSIUS, 37, "°F"): ("rescaled", 37, "°C"),
        (CELSIUS, 60, "°C"): ("out_of_range", None, None),
        (OXYGEN, 0.21, "%"): ("rescaled", 21, "%"),
        (OXYGEN, 0.2, "%"): ("out_of_range", None, None),
        (GLUCOSE, 1.1, "g/L"): ("valid", 1.1, "g/L"),
        (GLUCOSE, 0.1, "mg/mL"): ("valid", 0.1, "g/L"),
        (GLUCOSE, 6, "mmol/L"): ("inconvertible", None, None),
        (TROPONIN, 50, "ug/L"): ("valid", 5e-5, "g/L"),
    }
    hospital = make_hospital_with_units()
    for minute, (item_id, value, unit) in enumerate(cases):
        add_event = hospital.lab if item_id in (GLUCOSE, TROPONIN) else hospital.chart
        add_event(1, f"09:{minute:02}", item_id, value, valueuom=unit)
    source_dir = hospital.write(tmp_path / "sources")
    valid_df, quarantine_df = write_harmonized_events(
        spark, source_dir, f"{tmp_path}/out"
    )
    all_events_df = valid_df.union(quarantine_df)
    assert [row[-3:] for row in all_events_df.orderBy("charttime").collect()] == list(
        map(pytest.approx, cases.values())
    )
    assert collect_sorted_rows(valid_df.select("outcome").distinct()) == [
        ("rescaled",),
        ("valid",),
    ]
    assert_matches_sql(
        all_events_df, load_spec_sql("harmonize_measurement_units"), source_dir
    )


def test_harmonized_dataset_converts_units_before_masking(spark, tmp_path):
    hospital = make_hospital_with_units()
    hospital.chart(1, "09:00", SYSTOLIC, 16, valueuom="kPa")
    hospital.chart(1, "09:00", CELSIUS, 113, valueuom="°F")
    hospital.chart(1, "09:00", OXYGEN, 0.4, valueuom="%")
    hospital.chart(1, "09:00", HEART_RATE, 80)
    hospital.lab(1, "09:00", GLUCOSE, 1.1, valueuom="g/L")
    hospital.chart(1, "10:00", SYSTOLIC, 120, valueuom="kg")
    dataset_df = sepsis_dataset_harmonized(spark, hospital.write(tmp_path))
    assert len(dataset_df.columns) == 48
    converted_row, masked_row = (
        dataset_df.orderBy("hour")
        .select("sbp", "temp", "fio2", "hr", "glucose")
        .collect()
    )
    assert tuple(converted_row) == pytest.approx((120.00992, 45, 40, 80, 110))
    assert tuple(masked_row) == (None,) * 5


def test_harmonized_sample_matches_reference_sql_on_converted_events(
    spark, sample_tables
):
    valuenum_expr = (
        "if(outcome = 'no_unit', valuenum, coalesce(expected_value, 'NaN')) AS valuenum"
    )
    with open_duckdb(sample_tables) as connection:
        events = connection.sql(load_spec_sql("converted_events"))
        events.project(
            f"* REPLACE ({valuenum_expr}), 0 AS labevent_id, charttime AS storetime"
        ).create("converted")
        for table_name, excluded_key in (
            ("chartevents", "hadm_id"),
            ("labevents", "stay_id"),
        ):
            table_events = connection.sql(
                f"SELECT * EXCLUDE ({excluded_key}) FROM converted WHERE linksto = '{table_name}'"
            )
            table_events.create_view(table_name)
        expected = connection.sql(load_spec_sql("sepsis_dataset")).to_arrow_table()
    assert_same_rows(
        sepsis_dataset_harmonized(spark, sample_tables).toArrow(), expected
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("session", "characters_per_edit"),
    [("spark", 5), ("without_broadcast", 5), ("spark", 1)],
)
def test_similar_pairs_match_brute_force(request, session, characters_per_edit):
    rng = random.Random(session)
    alphabet = "aaabé😀"
    texts = {""}
    for _ in range(70):
        base_text = "".join(
            rng.choices(alphabet, k=rng.choice([1, 3, 4, 5, 7, 8, 9, 10, 11, 25]))
        )
        for _ in range(rng.choice([2, 2, 9])):
            text = base_text
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(text) + 1)
                text = (
                    text[:position]
                    + rng.choice(["", "", *alphabet])
                    + text[position + rng.randrange(2) :]
                )
            texts.add(text)
    candidate_pairs = [
        (a, b, edit_distance(a, b))
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance)
        for a, b, distance in candidate_pairs
        if distance <= min(2, max(len(a), len(b)) / characters_per_edit)
    ]
    texts_df = frame(
        request.getfixturevalue(session),
        "text string",
        [(text,) for text in [*texts, *texts, None]],
    )
    assert len(expected) > 150
    assert (
        collect_sorted_rows(find_similar_pairs(texts_df, characters_per_edit))
        == expected
    )


def test_blocking_avoids_all_pairs_comparison_for_names_with_a_common_prefix(spark):
    names_df = spark.range(5000).selectExpr(
        "concat('alfamycin 250 mg, lot ', left(md5(string(id)), 9), ', slow') AS text"
    )
    misspelled_df = names_df.filter("text LIKE '%lot cfcd%'").selectExpr(
        "replace(text, 'mycin', 'micin')"
    )
    pairs_df = find_similar_pairs(names_df.union(misspelled_df), 5)
    assert [distance for *_, distance in pairs_df.collect()] == [1]
    block_sizes_df = spark.read.parquet(*pairs_df.inputFiles()).groupBy("parts").count()
    assert block_sizes_df.groupBy().max("count").first()[0] == 2


def test_connected_components_of_long_chain_star_and_ring(either_session):
    nodes = random.Random(5).sample(range(1000), 140)
    chain = nodes[:100]
    star = nodes[100:130]
    ring = nodes[130:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
    ]
    edges += [(ring[n - 1], ring[n]) for n in range(len(ring))] * 2
    components_df = connected_components(
        frame(either_session, "one bigint, other bigint", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    )


def test_transitively_linked_spellings_resolve_to_one_drug_in_exposure_table(
    spark, tmp_path
):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    hospital.order(1, "Alfamycin", "09:00", "10:00")
    hospital.order(1, " ALFAMYCIN", "10:00", "11:00")
    hospital.order(1, "Älfamicin", "10:00", "10:30")
    hospital.order(1, "Betamycin", "11:00", "11:30")
    hospital.order(1, None, "12:00", "12:30")
    for _ in range(2):
        hospital.order(None, "Alfamicin", "09:00", None)
    names_df = resolve_antibiotic_names(
        spark, hospital.write(tmp_path / "sources"), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(names_df) == [
        (" ALFAMYCIN", "alfamycin", "Alfamicin", 1, 1, 2, 3),
        ("Alfamicin", "alfamicin", "Alfamicin", 2, 2, 0, 3),
        ("Alfamycin", "alfamycin", "Alfamicin", 1, 1, 2, 3),
        ("Betamycin", "betamycin", "Betamycin", 1, 0, 1, 1),
        ("Älfamicin", "älfamicin", "Alfamicin", 1, 1, 1, 3),
    ]
    links_df = spark.read.parquet(f"{tmp_path}/out/links")
    assert collect_sorted_rows(links_df) == [
        ("alfamicin", "alfamycin", 1),
        ("alfamicin", "älfamicin", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/antibiotic_hours").drop("stay_id")
    ) == [
        (timestamp_at("09:00"), 1, "Alfamicin", 1),
        (timestamp_at("10:00"), 1, "Alfamicin", 1),
        (timestamp_at("11:00"), 2, "Alfamicin; Betamycin", 1),
        (timestamp_at("12:00"), 0, None, 1),
    ]
