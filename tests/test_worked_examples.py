"""Test the analyses on small datasets against hand-calculated results, including boundary cases."""

import math
from datetime import date, timedelta

import pytest

from roadledger.plans import (
    extracts,
    geography,
    outcomes,
    plausibility,
    quality,
    territories,
    timeline,
)
from roadledger.tables import DEPARTMENTS
from tests.building import make_register, make_rows
from tests.comparing import assert_same_rows

TOWN_TABLES = {
    "caract": make_rows(
        "num_acc an mois jour hrmn lum dep com agg atm col",
        ("a", 2024, 1, 1, "08:30", 1, "01", "01001", 1, 1, 1),
        ("b", 2024, 1, 2, " 7 :00", 3, "01", "01002", 1, 2, 1),
        ("c", 2023, 2, 31, "24:00", 1, None, "02001", 2, 2, 6),
        ("empty", 2023, 1, 2, "0745", 1, "1", None, 1, 1, 6),
        ("invalid", 2024, 13, 1, "08:30", 1, "01", "01001", 1, 1, 1),
    ),
    "lieux": make_rows(
        "num_acc catr voie surf vma",
        ("a", 3, "D1", 1, 130),
        ("a", 4, "D1", 1, 50),
        ("b", 3, "D2", 2, 131),
        ("lost", 1, None, 1, 90),
    ),
    "vehicules": make_rows(
        "num_acc id_vehicule catv obsm",
        ("a", "v1", 7, 2),
        ("a", "v2", 33, 2),
        ("b", None, 7, 2),
        ("lost", "v1", 1, 0),
    ),
    "usagers": make_rows(
        "num_acc id_usager id_vehicule catu grav sexe an_nais secu1 secu2",
        ("a", "p1", "v1", 1, 1, 1, 1914, 1, 1),
        ("a", "p1", "v1", 1, 2, 1, 1914, 1, 1),
        ("a", "p2", "v2", 1, 2, 1, 1913, 2, 6),
        ("b", "p3", None, 3, 2, 2, 2024, 0, None),
        ("c", None, "v9", 2, 3, 2, 2004, 0, -1),
        ("c", None, "v9", 2, 4, 2, 2004, 0, -1),
        ("lost", "p5", "v1", 1, 2, 1, None, -1, None),
        ("a", "p6", "v1", 1, 5, 1, 1990, 1, 1),
    ),
    "departements": make_rows(
        "dep region population",
        ("01", "R", 500_000),
        ("02", "R", 1_500_000),
        ("03", None, None),
    ),
}

EXPECTED_TOWN_RESULTS = {
    extracts.join_accidents_people: [
        ("a", "p1", 1, 1, 2024, 1, "01", 1, 1),
        ("a", "p2", 1, 2, 2024, 1, "01", 1, 1),
        ("b", "p3", 3, 2, 2024, 1, "01", 3, 2),
        ("c", None, 2, 3, 2023, 2, None, 1, 2),
    ],
    extracts.join_accidents_locations: [
        ("a", "01", "01001", 1, 1, 3, "D1", 1, 130),
        ("b", "01", "01002", 3, 2, 3, "D2", 2, 131),
    ],
    extracts.join_four_tables: [
        ("a", "v1", "p1", "v1", "01", 1, 3, 7, 1),
        ("a", "v1", "p2", "v2", "01", 1, 3, 7, 2),
        ("a", "v2", "p1", "v1", "01", 1, 3, 33, 1),
        ("a", "v2", "p2", "v2", "01", 1, 3, 33, 2),
        ("b", None, "p3", None, "01", 3, 3, 7, 2),
    ],
    extracts.killed_people: [
        ("a", "p2", "v2", 1, 2, 1, 1913),
        ("b", "p3", None, 3, 2, 2, 2024),
        ("lost", "p5", "v1", 1, 2, 1, None),
    ],
    extracts.accident_summary: [
        ("a", "01", 3, 2, 2, 1, 0, 2),
        ("b", "01", 3, 1, 1, 1, 0, 2),
        ("c", None, None, 0, 1, 0, 1, 3),
        ("empty", "1", None, 0, 0, 0, 0, None),
    ],
    extracts.person_detail: [
        ("a", "p1", 1, 1, 110, "01", 1, 1, 3, 130, 7),
        ("a", "p2", 1, 2, None, "01", 1, 1, 3, 130, 33),
        ("b", "p3", 3, 2, 0, "01", 3, 2, 3, 131, None),
        ("c", None, 2, 3, 19, None, 1, 2, None, None, None),
    ],
    quality.orphan_audit: [
        ("lieux_without_caract", 3, 1),
        ("vehicules_without_caract", 4, 1),
        ("usagers_without_caract", 5, 1),
        ("caract_without_lieux", 4, 2),
        ("caract_without_vehicules", 4, 2),
        ("caract_without_usagers", 4, 1),
        ("usagers_without_vehicules", 5, 2),
    ],
    quality.location_choice_bounds: [(3, 1, 2), (4, 0, 1)],
    plausibility.contradictory_accidents: [("b", True, False, True, False)],
    outcomes.severity_by_age_and_sex: [
        (110, 1, 1, 1, 0, 0, 0),
        (None, 1, 1, 0, 1, 0, 0),
        (0, 2, 3, 0, 1, 0, 0),
        (10, 2, 2, 0, 0, 1, 0),
    ],
    outcomes.severity_by_vehicle_category: [
        (7, 2, 1, 0, 0, 0, 0.0),
        (33, 1, 1, 1, 0, 0, 1.0),
        (1, 1, 1, 1, 0, 0, 1.0),
    ],
    outcomes.collision_matrix: [(7, 33, 1, 1, 0), (33, 7, 1, 1, 1)],
    outcomes.safety_equipment_outcomes: [
        (1, 1, 1, 0, 0, 0.0),
        (1, 2, 1, 1, 0, 1.0),
        (1, 6, 1, 1, 0, 1.0),
        (1, None, 1, 1, 0, 1.0),
        (2, 0, 1, 0, 1, 1.0),
    ],
    outcomes.deaths_by_speed_limit: [
        (3, 130, 1, 1, 1, 100.0),
        (3, None, 1, 1, 1, 100.0),
    ],
    outcomes.weather_death_odds: [(2, 1, 1, 1.0, math.exp(-3.92), math.exp(3.92))],
    territories.top_communes_per_department: [
        ("01", 1, "01001", 1, 0.5),
        ("01", 2, "01002", 1, 0.5),
    ],
    timeline.accidents_by_weekday_and_hour: [
        (1, 8, 1, 1),
        (2, 7, 1, 1),
        (None, None, 1, 0),
        (1, None, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def town(spark):
    return make_register(spark, **TOWN_TABLES)


def accidents(spark, columns, *rows, deaths=(), roads=None):
    """Build a register of accidents with sequential IDs starting at 0.

    Each accident ID in `deaths` adds one fatality. Location rows in `roads` are matched to accidents by position.
    """
    caract = [
        {"num_acc": str(acc_id), "jour": 1, "mois": 1, **row}
        for acc_id, row in enumerate(make_rows(columns, *rows))
    ]
    usagers = [
        {"num_acc": str(acc_id), "id_usager": str(person_id), "grav": 2}
        for person_id, acc_id in enumerate(deaths)
    ]
    return make_register(
        spark,
        caract=caract,
        usagers=usagers,
        lieux=[
            {"num_acc": str(acc_id), **row} for acc_id, row in enumerate(roads or ())
        ],
    )


def build_daily_accidents(spark, *counts):
    """Build a register from (department, days since 30 December 2023, accident count) tuples."""
    dep_dates = [
        (dep, date(2023, 12, 30) + timedelta(offset))
        for dep, offset, count in counts
        for _ in range(count)
    ]
    return accidents(
        spark,
        "dep an mois jour",
        *((dep, day.year, day.month, day.day) for dep, day in dep_dates),
    )


@pytest.mark.parametrize(
    "analysis", EXPECTED_TOWN_RESULTS, ids=lambda analysis: analysis.__name__
)
def test_analysis_matches_expected_town_results(town, analysis):
    assert_same_rows(analysis(town), EXPECTED_TOWN_RESULTS[analysis])


def test_duplicates_conflict_only_in_columns_with_differing_values(town):
    rows = quality.duplicate_conflicts(town).collect()
    assert len(rows) == 54 and {row[::2] for row in rows} == {
        ("caract", 0),
        ("lieux", 1),
        ("vehicules", 0),
        ("usagers", 2),
    }
    assert_same_rows(
        [row for row in rows if row[3]],
        [("lieux", "catr", 1, 1), ("lieux", "vma", 1, 1), ("usagers", "grav", 2, 2)],
    )


def test_column_profile_counts_raw_rows(town):
    profile = {row[:2]: row[2:] for row in quality.column_profile(town).collect()}
    assert len(profile) == 60 and profile["usagers", "secu2"] == (8, 2, 2, 3, -1, 6)
    assert profile["caract", "dep"] == (5, 1, 0, 2, None, None) and profile[
        "caract", "lat"
    ] == (5, 5, 0, 0, None, None)


def test_regional_rollup_and_code_repairs_use_department_lookup(town):
    departments = town.source(DEPARTMENTS)
    assert_same_rows(
        territories.regional_rollup(town, departments),
        [
            (2024, "dep", "01", 2, 2, 500_000, 4.0),
            (2024, "region", "R", 2, 2, 2_000_000, 1.0),
            (2024, "all", None, 2, 2, 2_000_000, 1.0),
        ],
    )
    assert_same_rows(
        plausibility.department_code_repairs(town, departments),
        [("1", "01", "spelling", 1), (None, "02", "commune", 1)],
    )


def test_plausibility_checks_at_boundary_values(spark, town):
    register = accidents(
        spark,
        "an mois jour hrmn lat lon dep",
        (2024, 2, 29, "23:59", 90.0, -180.0, "01"),
        (2023, 2, 29, "00:00", 0.0, 1.0, "01"),
        (2099, 1, 1, "7:45", 0.0, 0.0, "01"),
        (1999, 1, 1, None, 90.5, 1.0, "1"),
    )
    expected = [
        ("1", True, False, False, False),
        ("2", False, True, True, False),
        ("3", True, True, True, True),
    ]
    assert_same_rows(
        plausibility.implausible_accidents(register, town.source(DEPARTMENTS)), expected
    )


@pytest.mark.parametrize(
    ("fatal", "rare"),
    [(20, [("atm=5", 1, 1, 0.05), ("atm=5,lum=1", 2, 1, 0.05)]), (21, [])],
)
def test_frequent_circumstances_require_at_least_five_percent_support(
    spark, fatal, rare
):
    register = accidents(
        spark, "lum atm", (1, 5), *[(1, -1)] * (fatal - 1), (2, 5), deaths=range(fatal)
    )
    assert_same_rows(
        outcomes.frequent_fatal_circumstances(register),
        [("lum=1", 1, fatal, 1.0), *rare],
    )


def test_expected_deaths_are_standardised_by_road_type(spark):
    register = accidents(
        spark,
        "dep agg",
        ("01", 1),
        ("01", 2),
        (None, 1),
        ("02", 2),
        deaths=[0, 0, 0, 2],
        roads=[{"catr": 3}] * 4,
    )
    assert_same_rows(
        territories.standardised_deaths_by_department(register),
        [("01", 2, 3, 2.0, 1.5), (None, 1, 1, 2.0, 0.5), ("02", 1, 0, 0.0, None)],
    )


def test_department_ranking_allows_ties_and_compares_only_consecutive_years(spark):
    register = accidents(
        spark,
        "an dep",
        (2020, "01"),
        (2021, None),
        (2022, None),
        (2022, None),
        (2022, "01"),
        (2022, "02"),
        (22, "02"),
        deaths=range(7),
    )
    assert_same_rows(
        territories.department_ranking_by_year(register),
        [
            (2020, "01", 1, 1, 1, None, None),
            (2021, None, 1, 1, 1, None, None),
            (2022, None, 2, 2, 1, 1, 1),
            (2022, "01", 1, 1, 2, None, None),
            (2022, "02", 1, 1, 2, None, None),
        ],
    )


def test_street_ranking_normalises_addresses_and_skips_ranks_after_ties(spark):
    addresses = [
        "12 rue\xa0 d'Été",
        " RUE D'ÉTÉ ",
        "1 2 rue",
        "2 rue",
        "rue",
        "A7",
        " ",
        None,
    ]
    register = accidents(
        spark, "com adr", *(("c", address) for address in addresses), (None, "rue")
    )
    assert_same_rows(
        territories.street_ranking(register),
        [
            ("c", "RUE D'ÉTÉ", 2, 1),
            ("c", "RUE", 2, 1),
            ("c", "2 RUE", 1, 3),
            ("c", "A7", 1, 3),
        ],
    )


def test_rolling_total_spans_seven_days_and_ytd_total_resets_each_year(spark):
    rolling_df = timeline.daily_accidents_rolling(
        build_daily_accidents(
            spark, ("01", 0, 2), ("01", 2, 1), ("02", 7, 1), (None, 30, 1)
        )
    )
    rows = rolling_df.orderBy("dep", "acc_date").collect()
    assert [row[2:] for row in rows[:8]] == [
        (2, 2, 2),
        (0, 2, 2),
        (1, 3, 1),
        *[(0, 3, 1)] * 4,
        (0, 1, 1),
    ]
    assert [row[2:] for row in rows[8:]] == [*[(0, 0, 0)] * 7, (1, 1, 1)]


def test_unusual_days_require_at_least_eight_weeks_of_history(spark):
    history_boundary = [
        ("01", 55, 9),
        ("01", 56, 3),
        ("01", 57, 2),
    ]
    at_threshold = [("02", 0, 8), ("02", 56, 4)]
    above_threshold = [("03", 0, 8), ("03", 56, 5)]
    unusual_days_df = timeline.unusual_accident_days(
        build_daily_accidents(spark, *history_boundary, *at_threshold, *above_threshold)
    )
    assert_same_rows(
        unusual_days_df,
        [("01", date(2024, 2, 24), 3, 0.0), ("03", date(2024, 2, 24), 5, 1.0)],
    )


def test_hotspot_cells_require_at_least_twice_the_mean_density(spark):
    cell_counts = {
        (0, 0): 4,
        (-1, 1): 4,
        (0, 5): 4,
        (0, 4): 1,
        (9, 9): 1,
        (20, 9): 1,
        (30, 9): 1,
        (40, 9): 1,
        (50, 9): 1,
    }
    points = [
        ((y + 0.5) / 100, (x + 0.5) / 100)
        for (y, x), count in cell_counts.items()
        for _ in range(count)
    ]
    register = accidents(spark, "lat lon", *points, (0.0, 0.0), deaths=[0, 0])
    assert_same_rows(
        geography.hotspot_zones(register),
        [(0, 0, 4, -1, 1, 8), (-1, 1, 4, -1, 1, 8), (0, 5, 4, 0, 5, 4)],
    )
    density_df = geography.accident_density_grid(register).filter("cell_y < 9")
    assert_same_rows(
        density_df,
        [(0, 0, 4, 2, 8), (-1, 1, 4, 0, 8), (0, 5, 4, 0, 5), (0, 4, 1, 0, 5)],
    )


def test_black_spot_requires_three_accidents_within_one_kilometre(spark):
    roads = make_rows(
        "catr voie pr",
        (3, "D1", "4"),
        (3, "D1", "05"),
        (3, "D1", "6"),
        (3, "D1", "(6)"),
        (3, "d1", "6"),
        (4, "D1", "6"),
        (3, "D1", "8"),
    )
    assert_same_rows(
        geography.road_black_spots(
            accidents(spark, "dep", *[("01",)] * 7, roads=roads)
        ),
        [("01", 3, "D1", 5, 1, 3)],
    )
