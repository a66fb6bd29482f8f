"""Test each query's handling of nulls, ties and duplicates against hand-computed results. All data is synthetic.

A query and its reference SQL could share the same logic error, so these cases do not depend on that SQL.
"""

from datetime import date

import pytest

from crashworks.catalog import batch_queries
from tests.support import timestamp_at, rows, write_tables

UNIT_KEY_COLUMNS = "crash_id unit_nbr"
POLICY = "LIABILITY INSURANCE POLICY"
LICENSE = "DRIVER LICENSE"


def make_records(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and rounds floats to nine decimal places."""

    def run_query(query_name, options=None, **tables):
        result = rows(
            batch_queries()[query_name](
                spark, write_tables(tmp_path, **tables), **options or {}
            )
        )
        return [
            tuple(
                float(f"{value:.9f}") if isinstance(value, float) else value
                for value in row
            )
            for row in result
        ]

    return run_query


def test_unit_register(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_make_id death_cnt",
        (1, 1, "A", 2),
        (1, 1, "A", 2),
        (None, None, None, None),
    )
    assert answer("unit_register", units=units) == [
        *[(1, 1, "A", None, None, None, 2, True)] * 2,
        (*[None] * 7, False),
    ]


def test_non_female_deaths_without_airbag(answer):
    person_rows = [
        ("NA", 1),
        ("NA", 1),
        ("female", 2),
        ("FEMALE", 1),
        (None, 1),
        ("MALE", None),
        ("MALE", 0),
    ]
    persons = make_records(
        "prsn_gndr_id death_cnt prsn_airbag_id",
        *[(*person, "NOT DEPLOYED") for person in person_rows],
    )
    actual = answer("non_female_deaths_without_airbag", primary_person=persons)
    assert [row[2:] for row in actual] == [("NA", 1), ("NA", 1), ("female", 2)]


def test_validly_licensed_drivers(answer):
    licenses = [
        (LICENSE, "NA"),
        (LICENSE, "NA"),
        (LICENSE, None),
        (LICENSE, "UNKNOWN"),
        (None, "CLASS C"),
    ]
    actual = answer(
        "validly_licensed_drivers",
        primary_person=make_records("drvr_lic_type_id drvr_lic_cls_id", *licenses),
    )
    assert actual == [(None, None, LICENSE, "NA", None)] * 2


def test_units_without_color(answer):
    units = make_records(
        "veh_make_id veh_color_id",
        ("A", None),
        ("A", None),
        ("NA", "NA"),
        (None, None),
        ("B", "na"),
    )
    assert [row[2:] for row in answer("units_without_color", units=units)] == [
        ("A", None),
        ("A", None),
        ("NA", "NA"),
    ]


def test_severe_damage_string_and_numeric_comparison(answer):
    damage_scales = [
        ("DAMAGED 10", None),
        (None, "UNKNOWN"),
        *[("NA", "DAMAGED 5")] * 2,
        ("DAMAGED 4", "NO DAMAGE"),
    ]
    units = make_records(
        "veh_dmag_scl_1_id veh_dmag_scl_2_id fin_resp_type_id",
        *[(*pair, POLICY) for pair in damage_scales],
    )
    assert [row[2:] for row in answer("severely_damaged_units", units=units)] == [
        *damage_scales[2:4],
        (None, "UNKNOWN"),
    ]
    assert [
        row[3:]
        for row in answer(
            "severe_insured_units", units=[*units, {"veh_dmag_scl_1_id": "DAMAGED 7"}]
        )
    ] == [
        ("DAMAGED 10", None, False, True),
        *[("NA", "DAMAGED 5", True, True)] * 2,
        (None, "UNKNOWN", True, False),
    ]


def test_alcohol_units(answer):
    factors = [
        ("ALCOHOL", "ALCOHOL"),
        (None, "HAD ALCOHOL"),
        (None, "HAD ALCOHOL"),
        ("alcohol", None),
    ]
    actual = answer(
        "alcohol_units",
        units=make_records("contrib_factr_1_id contrib_factr_2_id", *factors),
    )
    assert [row[2:] for row in actual] == factors[:3]


def test_group_and_distinct_counts_include_nulls(answer):
    units = make_records(
        "veh_body_styl_id veh_lic_state_id vin",
        ("VAN", None, "V"),
        ("VAN", None, "V"),
        (None, "NA", None),
    )
    assert answer("units_by_style_and_state", units=units) == [
        ("VAN", None, 2),
        (None, "NA", 1),
    ]
    assert answer("distinct_vehicle_numbers", units=units) == [(2,)]


def test_casualties_by_license_state(answer):
    casualty_rows = [
        ("A", 1, None),
        ("A", None, 1),
        ("A", None, 1),
        ("B", 5, None),
        (None, -1, 0),
    ]
    persons = make_records("drvr_lic_state_id tot_injry_cnt death_cnt", *casualty_rows)
    assert answer("casualties_by_license_state", primary_person=persons) == [
        ("A", 3),
        ("B", None),
        (None, -1),
    ]


def test_rankings_break_ties_by_code_point_with_nulls_last(answer):
    unit_rows = [
        ("a", "red", "a"),
        ("a", "WHITE", "Z"),
        ("Z", None, None),
        ("Z", "RED", None),
        *[(None, None, "NA")] * 2,
    ]
    units = make_records("veh_make_id veh_color_id veh_lic_state_id", *unit_rows)
    assert answer("top_color_per_make", units=units) == [
        ("Z", "RED", 1),
        ("a", "WHITE", 1),
        (None, None, 2),
    ]
    assert answer("top_plate_states", {"k": 2}, units=units) == [
        (1, "NA", 2),
        (2, "Z", 1),
    ]
    assert answer("runner_up_makes", {"first": 2}, units=units) == [
        (2, "a", 2),
        (3, None, 2),
    ]


def test_top_make_per_zip(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_make_id",
        (1, 1, "b"),
        (1, 1, "b"),
        (2, 1, "C"),
        (2, 1, "na"),
        (3, None, "A"),
    )
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} drvr_zip",
        (1, 1, "07"),
        (2, 1, "07"),
        (2, 1, "07"),
        (3, None, "07"),
        (1, 1, None),
    )
    assert answer("top_make_per_zip", units=units, primary_person=persons) == [
        ("07", "C", 2, 0.5)
    ]


def test_make_casualty_comparison(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_make_id",
        (1, 1, "C"),
        (1, None, "B"),
        (1, None, "B"),
        (1, 2, "A"),
        (None, 1, "D"),
    )
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} tot_injry_cnt death_cnt",
        (1, 1, 1, None),
        (1, None, 1, 1),
        (None, 1, 9, 9),
    )
    actual = answer("make_casualty_comparison", units=units, primary_person=persons)
    assert actual == [("A", 3, 0, 2, 2, 0), ("B", 6, 0, 1, 3, -2), ("C", 3, 1, 3, 1, 2)]


def test_unit_person_pairs_and_speeding_triples(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_make_id", (1, 1, "A"), (1, None, None), (None, 1, "A")
    )
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} drvr_lic_type_id",
        *[(1, 1, LICENSE)] * 2,
        (1, None, LICENSE),
        (None, 1, LICENSE),
    )
    charges = make_records(
        f"{UNIT_KEY_COLUMNS} charge",
        *[(1, 1, "SPEED")] * 2,
        (1, None, "SPEED"),
        (1, 1, "speed"),
        (None, 1, "SPEED"),
    )
    pairs = answer("unit_person_pairs", units=units, primary_person=persons)
    expected_pairs = [
        (1, 1, True),
        (1, 1, True),
        (1, None, False),
        (None, 1, False),
        (None, 1, False),
        (None, None, False),
    ]
    assert [(pair[1], pair[5], pair[8]) for pair in pairs] == expected_pairs
    triples = answer(
        "speeding_triples", units=units, primary_person=persons, charges=charges
    )
    assert triples == [(1, "A", 9, 4), (1, None, 9, 0)]


def test_casualty_cube(answer):
    units = make_records(
        "crash_id veh_make_id death_cnt",
        (1, "A", 1),
        (1, "A", 1),
        (1, None, None),
        (None, None, None),
    )
    expected_by_make = [
        (level, *cell)
        for level in range(4)
        for cell in [("A", None, None, 2, 1, 2), (*[None] * 3, 2, 1, 0)]
    ]
    assert answer("casualty_cube", units=units) == expected_by_make + [
        (level, *[None] * 3, 4, 1, 2) for level in range(4, 8)
    ]


def test_charge_categories(answer):
    charges = make_records(
        "crash_id charge",
        *[(1, "DWI INTOX speed")] * 2,
        (None, "SPEED"),
        (2, None),
        (2, ""),
    )
    actual = answer("charge_categories", charges=charges)
    assert actual == [
        ("alcohol", 2, 1, 1, 0),
        ("missing", 1, 1, 0, 0),
        ("other", 1, 1, 1, 0),
        ("speeding", 3, 1, 2, 2),
    ]


def test_damaged_property_items(answer):
    damages = make_records(
        "crash_id damaged_property",
        (1, "12 ft  of fence; FENCE,,none"),
        (2, "Fence"),
        (None, "fence, é"),
    )
    units = make_records(
        "crash_id contrib_factr_2_id",
        (1, "ALCOHOL"),
        (1, "ALCOHOL"),
        (2, "alcohol"),
        (None, "ALCOHOL"),
    )
    assert answer("damaged_property_items", damages=damages, units=units) == [
        ("FENCE", 4, 2, 1),
        ("É", 1, 0, 0),
    ]


def test_airbag_fatality_rates(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_make_id",
        (1, 1, "A"),
        (1, 1, "A"),
        (2, 1, "B"),
        (2, 1, "Unknown"),
    )
    person_rows = [
        (1, 1, "DEPLOYED, SIDE", 1),
        (1, 1, "DEPLOYED", None),
        (1, 1, "NOT DEPLOYED", 1),
        (1, 1, None, 1),
    ]
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} prsn_airbag_id death_cnt",
        *person_rows,
        (2, 1, "NOT DEPLOYED", 1),
    )
    actual = answer("airbag_fatality_rates", units=units, primary_person=persons)
    assert actual == [("A", 4, 2, 2, 2, 2.0), ("B", 0, 1, 0, 1, None)]


def test_driver_profile_by_body_style(answer):
    demographics = [
        ("X", "MALE", 20),
        ("X", "FEMALE", 31),
        ("X", None, 999),
        ("Y", "MALE", -1),
        ("NA", "MALE", 50),
    ]
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} prsn_ethnicity_id prsn_gndr_id prsn_age",
        *[(1, 1, *person) for person in demographics],
    )
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_body_styl_id",
        (1, 1, "VAN"),
        (1, 1, "VAN"),
        (1, 1, None),
    )
    actual = answer("driver_profile_by_body_style", units=units, primary_person=persons)
    assert actual == [
        ("VAN", "X", 6, 0.75, 2, 2, 25.5),
        ("VAN", "Y", 2, 0.25, 2, 0, None),
    ]


def test_zip_alcohol_hotspots(answer):
    driver_zips = [
        (1, 1, "33333-1"),
        (1, 1, "33333"),
        (1, 2, "22222"),
        (2, 1, "11111"),
        (3, 1, "33333"),
        (4, None, "11111"),
    ]
    persons = make_records(f"{UNIT_KEY_COLUMNS} drvr_zip", *driver_zips, (5, 1, "7030"))
    units = make_records(
        f"{UNIT_KEY_COLUMNS} contrib_factr_1_id", *[(1, 1, "ALCOHOL")] * 2
    )
    # The overall rate is 1 / 4, so the smoothed rates are 12.5 / 51 and 13.5 / 52.
    assert answer("zip_alcohol_hotspots", units=units, primary_person=persons) == [
        ("11111", 1, 0, 0.245098039, 0.980392157, 2),
        ("22222", 1, 0, 0.245098039, 0.980392157, 3),
        ("33333", 2, 1, 0.259615385, 1.038461538, 1),
    ]


def test_hit_and_run_by_license_and_cover(answer):
    unit_rows = [
        *[(1, 1, POLICY, "Y")] * 3,
        (1, 1, POLICY, None),
        (2, 1, None, "Y"),
        (3, None, None, "y"),
    ]
    units = make_records(f"{UNIT_KEY_COLUMNS} fin_resp_type_id veh_hnr_fl", *unit_rows)
    licenses = [
        (1, 1, LICENSE, "C"),
        (1, 1, None, None),
        (2, 1, LICENSE, None),
        (3, None, LICENSE, "C"),
    ]
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} drvr_lic_type_id drvr_lic_cls_id", *licenses
    )
    assert answer(
        "hit_and_run_by_license_and_cover", units=units, primary_person=persons
    ) == [
        (None, "no_person", False, 1, 0, 0.0),
        (None, "other", False, 1, 1, 1.0),
        (None, "valid", True, 4, 3, 0.75),
    ]


def test_uncharged_factor_rates(answer):
    factors = [
        *[(1, 1, "speed", "ALCOHOL")] * 2,
        (2, 1, None, "SPEED"),
        (3, None, "SPEED", None),
    ]
    units = make_records(
        f"{UNIT_KEY_COLUMNS} contrib_factr_1_id contrib_factr_2_id", *factors
    )
    charges = make_records(
        f"{UNIT_KEY_COLUMNS} charge",
        *[(1, 1, "speeding")] * 2,
        (2, 1, None),
        (2, 2, "SPEED"),
        (2, 1, "DWI"),
    )
    actual = answer("uncharged_factor_rates", units=units, charges=charges)
    assert actual == [(None, "alcohol", 1, 1, 1.0), (None, "speed", 2, 1, 0.5)]


def test_license_condition_outcomes(answer):
    actual = answer(
        "license_condition_outcomes",
        restrictions=make_records(
            f"{UNIT_KEY_COLUMNS} drvr_lic_restric_id",
            *[(1, 1, "NONE")] * 2,
            (2, 1, "NONE"),
            (3, None, "DAY"),
        ),
        endorsements=make_records(
            f"{UNIT_KEY_COLUMNS} drvr_lic_endors_id",
            (2, 1, "NONE"),
            (1, 1, "na"),
            (1, 1, None),
        ),
        units=make_records(
            f"{UNIT_KEY_COLUMNS} contrib_factr_2_id", *[(1, 1, "ALCOHOL")] * 2
        ),
        charges=make_records(
            f"{UNIT_KEY_COLUMNS} charge", (1, 1, "SPEED"), (2, 1, "speed")
        ),
        primary_person=make_records(
            f"{UNIT_KEY_COLUMNS} death_cnt", (1, 1, 1), (2, 1, None)
        ),
    )
    assert actual == [
        ("endorsement", "NONE", 1, 0, 0, 0),
        ("restriction", "NONE", 2, 1, 1, 1),
    ]


def test_body_style_collision_matrix(answer):
    two_unit_crash_rows = [
        (1, 1, "VAN"),
        (1, 1, "bus"),
        (1, 2, "VAN"),
        (1, None, "BUS"),
    ]
    excluded_rows = [
        (2, 1, "VAN"),
        (2, 2, "NA"),
        *[(3, unit_nbr, "VAN") for unit_nbr in range(3)],
    ]
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} tot_injry_cnt death_cnt", *[(1, 1, 1, None)] * 2
    )
    units = make_records(
        f"{UNIT_KEY_COLUMNS} veh_body_styl_id", *two_unit_crash_rows, *excluded_rows
    )
    assert answer(
        "body_style_collision_matrix", units=units, primary_person=persons
    ) == [("VAN", "VAN", 2, 1, 0, 0.5)]


def test_monthly_crash_trend(answer):
    unit_rows = [
        (1, timestamp_at(), None),
        (1, timestamp_at(days=40), 1),
        (1, None, 1),
        (2, timestamp_at(days=366), 0),
        (3, timestamp_at(days=366), None),
    ]
    units = make_records(
        "crash_id crash_ts death_cnt",
        *unit_rows,
        (4, None, 1),
        (None, timestamp_at(), 1),
    )
    trend = answer("monthly_crash_trend", units=units)
    assert trend[:2] == [
        (date(2024, 1, 1), 1, 1, 0, 1.0, None),
        (date(2024, 2, 1), 0, 0, 0, 0.5, None),
    ]
    assert trend[11:] == [
        (date(2024, 12, 1), 0, 0, 0, 0.0, None),
        (date(2025, 1, 1), 2, 0, 0, 0.666666667, 1),
    ]


def test_repeat_crash_vehicles(answer):
    crashes = [
        (1, timestamp_at()),
        (1, timestamp_at(days=5)),
        (2, timestamp_at()),
        (3, timestamp_at(days=90)),
        (4, timestamp_at(days=180, seconds=1)),
        (5, None),
    ]
    unit_rows = (
        [(vin, *crash) for vin in ("V", "na") for crash in crashes]
        + [("W", 1, timestamp_at())] * 2
        + [("W", None, timestamp_at())]
    )
    actual = answer(
        "repeat_crash_vehicles", units=make_records("vin crash_id crash_ts", *unit_rows)
    )
    assert actual == [
        ("V", 4, timestamp_at(), timestamp_at(days=180, seconds=1), 0, 2, 0)
    ]


def test_factor_pairs(answer):
    factors = [
        (1, "a", "B", None),
        (1, "B", "a", 1),
        (2, "B", "NONE", 1),
        (3, None, "NA", 0),
        (None, "a", "B", 1),
    ]
    units = make_records(
        "crash_id contrib_factr_1_id contrib_factr_2_id death_cnt", *factors
    )
    assert answer("factor_pairs", units=units) == [("B", "a", 1, 1, 1.5)]


def test_casualty_crash_patterns(answer):
    persons = make_records(
        "crash_id tot_injry_cnt",
        *[(crash_id, 1) for crash_id in [*range(20), 0, None]],
        (20, None),
    )
    unit_rows = [
        (crash_id, "VAN", "FOG", "BOND" if crash_id else "NONE")
        for crash_id in [*range(10), 9, 20]
    ]
    units = make_records(
        "crash_id veh_body_styl_id contrib_factr_2_id fin_resp_type_id", *unit_rows
    )
    actual = answer("casualty_crash_patterns", units=units, primary_person=persons)
    assert actual == [
        ("factor=FOG", 1, 10, 0.5),
        ("factor=FOG|style=VAN", 2, 10, 0.5),
        ("style=VAN", 1, 10, 0.5),
    ]


def test_column_profile(answer):
    charges = make_records(
        "charge", *[(charge,) for charge in ("na", "na", "Z", "Z", None, None, None)]
    )
    actual = [
        row
        for row in answer("column_profile", charges=charges, damages=[{}])
        if row[0] in ("charges", "damages")
    ]
    assert actual == [
        ("charges", "charge", 7, 3, 2, 3, "Z", 2),
        ("damages", "damaged_property", 1, 1, 0, 1, None, 0),
    ]


def test_make_spelling_map(answer):
    makes = (
        ["FORD"] * 19
        + [" ford"]
        + ["CORD"] * 20
        + ["ORD", "FORT", "FORT", "na ", " ", None]
    )
    assert answer(
        "make_spelling_map",
        units=make_records("veh_make_id", *[(make,) for make in makes]),
    ) == [
        (" ford", 1, "FORD", "FORD"),
        ("CORD", 20, "CORD", "CORD"),
        ("FORD", 19, "FORD", "FORD"),
        ("FORT", 2, "FORT", "FORT"),
        ("ORD", 1, "ORD", "CORD"),
    ]


def test_repeated_key_audit(answer):
    duplicate_rows = [
        (1, 1, None, None, timestamp_at()),
        (1, 1, None, None, timestamp_at()),
        (1, 1, None, None, timestamp_at(days=1)),
    ]
    units = make_records(
        f"{UNIT_KEY_COLUMNS} vin death_cnt received_ts",
        *duplicate_rows,
        (1, 1, "V", 0, timestamp_at()),
        *[(2, None, None, None, timestamp_at())] * 2,
    )
    actual = answer(
        "repeated_key_audit",
        units=units,
        primary_person=make_records(UNIT_KEY_COLUMNS, (1, 1), (1, 1), (1, 2)),
    )
    assert actual == [
        ("primary_person", 1, 1, 2, 1, 1, ""),
        ("units", 1, 1, 4, 3, 2, "death_cnt,vin"),
    ]


def test_orphan_audit(answer):
    units = make_records(UNIT_KEY_COLUMNS, (1, 1), (1, 1), (2, None))
    charges = make_records(
        UNIT_KEY_COLUMNS, (1, 1), (2, 1), (2, 1), (3, 1), *[(2, None)] * 2
    )
    assert answer(
        "orphan_audit",
        units=units,
        charges=charges,
        damages=make_records("crash_id", (2,), (None,)),
    ) == [
        ("charges", 2, 1, "no_unit", 2),
        ("charges", 2, None, "null_key", 2),
        ("charges", 3, 1, "no_crash", 1),
        ("damages", None, None, "null_key", 1),
    ]


def test_death_count_mismatches(answer):
    units = make_records(
        f"{UNIT_KEY_COLUMNS} death_cnt",
        (1, 1, None),
        (2, 1, 0),
        (2, 1, None),
        (3, 1, 0),
        (3, 1, 1),
        (4, None, 0),
    )
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} death_cnt",
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, None, 1),
        (5, 1, 1),
    )
    actual = answer("death_count_mismatches", units=units, primary_person=persons)
    assert actual == [(1, 1, None, 1, "missing"), (2, 1, 0, 1, "too_low")]


def test_join_fanout_audit(answer):
    units = make_records(UNIT_KEY_COLUMNS, (1, 1), (1, None), (2, 1), (2, 1), (None, 1))
    persons = make_records(UNIT_KEY_COLUMNS, (1, 1), (1, 1), (1, None))
    actual = answer(
        "join_fanout_audit",
        units=units,
        primary_person=persons,
        charges=make_records(UNIT_KEY_COLUMNS, (1, 1), (1, 9), (2, 1)),
    )
    assert actual == [(2, 2, 3, 3, 6, 12, 2)]


def test_crash_records(answer):
    actual = answer(
        "crash_records",
        units=make_records(
            "crash_id crash_ts veh_hnr_fl",
            (1, None, "Y"),
            (1, timestamp_at(), None),
            (None, timestamp_at(), "Y"),
        ),
        primary_person=make_records(
            "crash_id death_cnt tot_injry_cnt", *[(1, 1, None)] * 3
        ),
        charges=make_records("crash_id charge", (1, "SPEED"), (2, "speed")),
        damages=make_records(
            "crash_id damaged_property", (1, "NONE"), (1, None), (2, "none")
        ),
    )
    first_crash = (1, 2, 3, 1, 2, timestamp_at(), 3, 0)
    second_crash = (2, 0, 0, 1, 1, None, 0, 0)
    assert actual == [
        (*first_crash, False, True, True, False),
        (*second_crash, False, False, False, True),
    ]


def test_unit_summary(answer):
    unit_versions = [
        (1, 1, "Z", timestamp_at()),
        (1, 1, "A", timestamp_at(days=1)),
        (1, 1, None, timestamp_at(days=1)),
        (1, None, "B", timestamp_at()),
    ]
    actual = answer(
        "unit_summary",
        units=make_records(
            f"{UNIT_KEY_COLUMNS} veh_make_id received_ts", *unit_versions
        ),
        charges=make_records(
            f"{UNIT_KEY_COLUMNS} charge",
            (1, 1, "x"),
            (1, 1, "x"),
            (1, 1, "X"),
            (1, 1, None),
        ),
        restrictions=make_records(
            f"{UNIT_KEY_COLUMNS} drvr_lic_restric_id",
            (1, 1, "a"),
            (1, 1, "NA"),
            (1, 1, "NA"),
            (2, 1, "b"),
        ),
        endorsements=make_records(
            f"{UNIT_KEY_COLUMNS} drvr_lic_endors_id", (1, 1, None)
        ),
    )
    assert actual == [(1, 1, "A", None, None, None, None, 2, "NA|a", None)]


def test_validate_persons(answer):
    valid_rows = [(1, 1, "07030-1234", None, 120), (1, 1, "unknown", 0, None)]
    invalid_rows = [*[(1, 2, "7030", 0, 0)] * 2, (None, 1, None, -1, 121)]
    persons = make_records(
        f"{UNIT_KEY_COLUMNS} drvr_zip tot_injry_cnt prsn_age",
        *valid_rows,
        *invalid_rows,
    )
    actual = answer(
        "validate_persons",
        units=make_records(UNIT_KEY_COLUMNS, (1, 1), (1, 1)),
        primary_person=persons,
    )
    orphan_row = (1, 2, "7030", timestamp_at(), "no_unit,bad_zip")
    assert actual == [
        orphan_row,
        orphan_row,
        (None, 1, None, timestamp_at(), "missing_key,bad_count,bad_age"),
    ]
