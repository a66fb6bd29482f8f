"""Tests for the models: holdout accuracy, optimality conditions and absence of data leakage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashworks.models.casualty_risk import (
    casualty_risk_model,
    risk_examples,
    score_risk,
    train_risk_model,
)
from crashworks.models.charge_groups import charge_wording_groups
from crashworks.models.damage_levels import damage_level_model
from crashworks.models.features import DEFAULT_SPLIT
from crashworks.models.odds_ratios import casualty_odds_ratios
from crashworks.models.ranking_stability import ranking_stability
from crashworks.models.sturdiness import make_sturdiness_ratings
from crashworks.models.unusual_crashes import unusual_crash_reports
from crashworks.models.zip_clusters import zip_risk_clusters
from crashworks.plans.published import (
    count_alcohol_pairs,
    count_fatal_no_airbag_pairs,
    count_speeding_combinations,
)
from crashworks.schemas import UNIT_KEY
from crashworks.sources.tables import read_tables
from tests.support import sort_nulls_last, read_records, rows, run_sql, write_tables

CONTESTS_SQL = r"""
    WITH keyed AS (
        SELECT crash_id,
               min(veh_make_id)
                   FILTER (upper(veh_make_id) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')) AS make,
               max(if(veh_dmag_scl_1_id = 'NO DAMAGE', 0,
                      try_cast(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED (\d+)', 1) AS DOUBLE))) AS level
        FROM units WHERE unit_nbr IS NOT NULL GROUP BY crash_id, unit_nbr
        QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
    )
    SELECT a.make, b.make FROM keyed a JOIN keyed b USING (crash_id) WHERE a.make <> b.make AND a.level < b.level
"""
EXAMPLES_SQL = """
    SELECT true, concat(contrib_factr_1_id, '|', contrib_factr_2_id) LIKE '%ALCOHOL%',
           concat(contrib_factr_1_id, '|', contrib_factr_2_id) LIKE '%SPEED%',
           (veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')) IS TRUE, (prsn_age BETWEEN 65 AND 120) IS TRUE,
           (prsn_gndr_id = 'MALE') IS TRUE, (tot_injry_cnt > 0 OR p.death_cnt > 0) IS TRUE
    FROM units JOIN primary_person p USING (crash_id, unit_nbr)
"""
ZIP_RATES_SQL = """
    SELECT drvr_zip, count(*),
           count(*) FILTER (concat(contrib_factr_1_id, '|', contrib_factr_2_id) LIKE '%ALCOHOL%') / count(*),
           count(*) FILTER (concat(contrib_factr_1_id, '|', contrib_factr_2_id) LIKE '%SPEED%') / count(*),
           count(*) FILTER (veh_hnr_fl = 'Y') / count(*)
    FROM units JOIN primary_person USING (crash_id, unit_nbr)
    WHERE regexp_full_match(drvr_zip, '[0-9]{5}') GROUP BY 1 HAVING count(*) >= 30
"""
HOLDOUT_SQL = f"""
    SELECT crash_id, unit_nbr, bool_or(tot_injry_cnt > 0 OR p.death_cnt > 0) IS TRUE
    FROM units u JOIN primary_person p USING (crash_id, unit_nbr)
    GROUP BY ALL HAVING min(u.received_ts) >= TIMESTAMPTZ '{DEFAULT_SPLIT}'
"""


def assert_strengths_maximize_likelihood(ratings, folder):
    """Assert the maximum-likelihood condition: each make's expected wins equal its observed wins."""
    comparisons = rows(run_sql(folder, CONTESTS_SQL))
    wins = Counter(winner for winner, _ in comparisons)
    losses = Counter(loser for _, loser in comparisons)
    assert [rating[:3] for rating in ratings] == [
        (make, wins[make], losses[make]) for make in sorted(wins | losses)
    ]
    strengths = {make: strength for make, _, _, strength in ratings}
    expected_wins = {
        make: 2 * strength / (strength + 1) for make, strength in strengths.items()
    }
    for pair in comparisons:
        for make in pair:
            expected_wins[make] += strengths[make] / sum(map(strengths.get, pair))
    assert expected_wins == pytest.approx(
        {make: wins[make] + 1 for make in strengths}, abs=1e-6
    )


@pytest.mark.parametrize("tables", ["larger_tables", "awkward", "empty"])
def test_sturdiness_ratings(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_strengths_maximize_likelihood(
        rows(make_sturdiness_ratings(spark, folder)), folder
    )


@pytest.mark.parametrize("coarse_makes", [3, 100])
def test_sturdiness_handles_undefeated_make_and_disconnected_components(
    spark, tmp_path, coarse_makes
):
    comparisons = (
        [("A", "B")] * 300 + [("B", "C")] * 7 + [("C", "B")] * 3 + [("X", "Y")]
    )
    units = [
        {
            "crash_id": crash_id,
            "unit_nbr": level,
            "veh_make_id": make,
            "veh_dmag_scl_1_id": f"DAMAGED {level}",
        }
        for crash_id, makes in enumerate(comparisons)
        for level, make in zip((9, 10), makes)
    ]
    folder = write_tables(tmp_path, units=units)
    ratings_df = make_sturdiness_ratings(spark, folder, coarse_makes=coarse_makes)
    assert_strengths_maximize_likelihood(rows(ratings_df), folder)


@pytest.mark.parametrize("tables", ["larger_tables", "awkward"])
def test_log_likelihood_gradient_is_zero_at_fitted_odds_ratios(spark, request, tables):
    folder = request.getfixturevalue(tables)
    examples = np.array(rows(run_sql(folder, EXAMPLES_SQL)), float)
    design_matrix = examples[:, :-1]
    labels = examples[:, -1]
    term_stats = {
        term: stats for term, *stats in rows(casualty_odds_ratios(spark, folder))
    }
    counts, odds_ratios = zip(
        *map(
            term_stats.pop,
            ["intercept", "alcohol", "speed", "two_wheeler", "senior", "male"],
        )
    )
    assert not term_stats
    assert list(counts) == list(design_matrix.sum(axis=0))
    probabilities = 1 / (1 + np.exp(-design_matrix @ np.log(odds_ratios)))
    assert design_matrix.T @ (labels - probabilities) == pytest.approx(0, abs=1e-6)


def test_odds_ratios_are_null_without_a_finite_fit(spark, empty, tmp_path):
    keys = [{"crash_id": crash_id, "unit_nbr": 1} for crash_id in range(4)]
    persons = [
        {**key, "prsn_gndr_id": "MALE", "death_cnt": 1} for key in keys[:2]
    ] + keys[2:]
    for folder in (empty, write_tables(tmp_path, units=keys, primary_person=persons)):
        assert [ratio for *_, ratio in rows(casualty_odds_ratios(spark, folder))] == [
            None
        ] * 6


def test_risk_model_is_accurate_without_holdout_label_leakage(
    spark, larger_tables, tmp_path
):
    result_df = casualty_risk_model(spark, larger_tables, output=str(tmp_path))
    scored = result_df.orderBy(*UNIT_KEY).toPandas()
    num_positives = scored.casualty.sum()
    num_negatives = (~scored.casualty).sum()
    roc_auc = (
        scored.risk.rank()[scored.casualty].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.75
    assert abs(scored.risk.mean() - scored.casualty.mean()) <= 0.02
    assert (tmp_path / "casualty_risk_model" / "metadata").is_dir()

    units_df, persons_df = read_tables(spark, larger_tables, "units", "primary_person")
    holdout_df = persons_df.join(result_df, UNIT_KEY, "left_semi").withColumn(
        "death_cnt", F.lit(1)
    )
    relabeled = {
        "units": units_df,
        "primary_person": persons_df.join(result_df, UNIT_KEY, "left_anti").union(
            holdout_df
        ),
    }
    rescored = casualty_risk_model(spark, relabeled).orderBy(*UNIT_KEY).toPandas()
    assert list(rescored.risk) == pytest.approx(list(scored.risk), abs=1e-6)


def test_risk_model_is_stable_when_training_examples_are_replicated(
    spark, larger_tables
):
    examples_df = risk_examples(
        *read_tables(spark, larger_tables, "units", "primary_person")
    )
    replicated_df = examples_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(300)))
    )
    baseline_scores, replicated_scores = (
        np.array(
            [
                risk
                for *_, risk in rows(
                    score_risk(train_risk_model(train_df), examples_df)
                )
            ]
        )
        for train_df in (examples_df, replicated_df)
    )
    assert np.abs(baseline_scores - replicated_scores).mean() < 0.005


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_risk_model_scores_every_holdout_unit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scored = rows(casualty_risk_model(spark, folder))
    assert [example[:3] for example in scored] == rows(run_sql(folder, HOLDOUT_SQL))
    assert all(0 <= risk <= 1 for *_, risk in scored)


def test_damage_model_beats_mean_baseline_without_label_leakage(spark, larger_tables):
    result = (
        damage_level_model(spark, larger_tables)
        .toPandas()
        .set_index(UNIT_KEY)
        .sort_index()
    )
    train = result[result.role == "train"]
    test = result[result.role == "test"]
    assert np.linalg.norm(test.estimate - test.level) <= 0.85 * np.linalg.norm(
        train.level.mean() - test.level
    )

    units_df, persons_df = read_tables(spark, larger_tables, "units", "primary_person")
    sample = test.xs(1, level="unit_nbr", drop_level=False).head(200)
    is_sampled = (F.col("unit_nbr") == 1) & F.col("crash_id").isin(
        [int(crash_id) for crash_id, _ in sample.index]
    )
    labels = {
        name: F.when(is_sampled, "DAMAGED 7").otherwise(F.col(name))
        for name in units_df.columns
        if "dmag" in name
    }
    rescored_df = damage_level_model(
        spark, {"units": units_df.withColumns(labels), "primary_person": persons_df}
    )
    estimates = rescored_df.toPandas().set_index(UNIT_KEY).estimate
    assert list(estimates[sample.index]) == pytest.approx(
        list(sample.estimate), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_damage_model_scores_every_unit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = rf"""
        SELECT crash_id, unit_nbr,
               max(if(veh_dmag_scl_1_id = 'NO DAMAGE', 0,
                      try_cast(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([1-7])(\D|$)', 1) AS INTEGER))) AS level,
               if(level IS NULL, 'missing', if(min(received_ts) < TIMESTAMPTZ '{DEFAULT_SPLIT}', 'train', 'test'))
        FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY crash_id, unit_nbr"""
    scored = rows(damage_level_model(spark, folder))
    assert [unit[:4] for unit in scored] == rows(run_sql(folder, sql))
    assert all(0 <= estimate <= 7 for *_, estimate in scored)


def test_damage_model_learns_rare_make_effect_at_high_cardinality(spark, tmp_path):
    common_examples = [
        (f"MAKE {make}", f"DAMAGED {level}")
        for make in range(1_000)
        for level in (2, 3, 4) * 4
    ]
    invalid_examples = [
        ("RARE", "DAMAGED 0"),
        ("MAKE 1", "DAMAGED 07"),
        ("UNSEEN", "DAMAGED 10"),
    ]
    units = [
        {
            "crash_id": crash_id,
            "unit_nbr": 1,
            "veh_make_id": make,
            "veh_dmag_scl_1_id": label,
        }
        for crash_id, (make, label) in enumerate(
            [*invalid_examples, *common_examples, *[("RARE", "DAMAGED 7 WRECKED")] * 8]
        )
    ]
    rare, common, unseen, *_ = rows(
        damage_level_model(spark, write_tables(tmp_path, units=units))
    )
    assert [unit[2:4] for unit in (rare, common, unseen)] == [(None, "missing")] * 3
    assert rare[4] > 3.8
    assert (common[4], unseen[4]) == pytest.approx((3, 3), abs=0.05)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward", "empty"])
def test_ranking_stability_matches_per_crash_poisson_bootstrap(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rng = np.random.default_rng(0)
    units_df, persons_df, charges_df = read_tables(
        spark, folder, "units", "primary_person", "charges"
    )
    analyses = {
        3: count_fatal_no_airbag_pairs(units_df, persons_df),
        8: count_alcohol_pairs(units_df, persons_df),
        10: count_speeding_combinations(units_df, persons_df, charges_df),
    }
    expected = []
    for analysis_id, counts in (
        (analysis_id, rows(counts_df)) for analysis_id, counts_df in analyses.items()
    ):
        weights = {crash_id: rng.poisson(1, 4_000) for crash_id, _, _ in counts}
        labels = [
            label for [label] in sort_nulls_last({(label,) for _, label, _ in counts})
        ]
        groups = [
            [(crash_id, n) for crash_id, row_label, n in counts if row_label == label]
            for label in labels
        ]
        totals = np.array(
            [sum(n * weights[crash_id] for crash_id, n in group) for group in groups]
        ).reshape(-1, 4_000)
        ranks = np.argsort(-totals, axis=0, kind="stable").argsort(axis=0)
        for label, group, top5_prob in zip(
            labels, groups, ((ranks < 5) & (totals > 0)).mean(axis=1)
        ):
            std_error = pytest.approx(sum(n * n for _, n in group) ** 0.5)
            expected.append(
                (
                    analysis_id,
                    label,
                    sum(n for _, n in group),
                    std_error,
                    pytest.approx(top5_prob, abs=0.05),
                )
            )
    assert rows(ranking_stability(spark, folder)) == expected


@pytest.mark.parametrize("tables", ["sample_tables", "larger_tables", "awkward"])
def test_zip_clusters_converge_with_low_within_cluster_variance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    zips = rows(zip_risk_clusters(spark, folder))
    assert [row[:5] for row in zips] == rows(run_sql(folder, ZIP_RATES_SQL))
    points = np.array([row[2:5] for row in zips])
    labels = np.array([row[5] for row in zips])
    cluster_ids = sorted(set(labels))
    assert set(cluster_ids) <= {0, 1, 2, 3} and len(cluster_ids) == min(
        4, len(np.unique(points, axis=0))
    )
    distances = {
        label: np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
        for label in cluster_ids
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    assert all(
        (assigned_distances <= centroid_distances + 1e-9).all()
        for centroid_distances in distances.values()
    )
    assert (assigned_distances**2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_wording_groups_merge_typos_abbreviations_and_extra_words(spark, tmp_path):
    # Synthetic charges with deliberate misspellings.
    offences = {
        "SPEEDING": {
            "SPEEDING": 300,
            " speeding  50 in 30 zone": 90,
            "SPEDING": 20,
            "SPD OVER LIMIT": 20,
            "EXCESS SPEED IN WORK AREA": 40,
            "TOO FAST FOR RAIN": 90,
            "TOO FAST FOR RAIN 60 IN 45 ZONE": 25,
            "WITNESS SAW " * 500 + "SPEDING": 1,
        },
        "NO INSURANCE": {
            "NO INSURANCE": 500,
            "NO INS.": 30,
            "INSURANCE LAPSED (RULE 4.1)": 30,
            "NO INSURENCE": 2,
        },
        "DWI": {"DWI": 400, "D.W.I.": 10, "DWI, REPEAT": 10},
        "DID NOT GIVE WAY": {"DID NOT GIVE WAY": 900},
        "WRONG WAY": {"WRONG WAY": 40},
        "BROKEN SPEEDOMETER": {"BROKEN SPEEDOMETER": 20},
        "ÉCLAIRAGE": {"éclairage": 1},
        "12.5": {"12.5": 2, "": 1},
    }
    charges = [
        {"charge": text}
        for variants in offences.values()
        for text, n in variants.items()
        for _ in range(n)
    ]
    groups_df = charge_wording_groups(
        spark, write_tables(tmp_path, charges=[*charges, {"charge": None}])
    )
    assert rows(groups_df) == sorted(
        (text, n, offence, offence == "SPEEDING", "SPEED" in text)
        for offence, variants in offences.items()
        for text, n in variants.items()
    )


def test_anomalous_reports_are_flagged_for_review(spark, larger_tables, tmp_path):
    tables = {
        table: read_records(larger_tables, table)
        for table in ("units", "primary_person", "charges", "damages")
    }
    for crash_id, level in (
        (1, "NO DAMAGE"),
        (2, "DAMAGED 3"),
        (3, "DAMAGED 3"),
        (4, "DAMAGED 3"),
        (5, "DAMAGED 3"),
    ):
        keys = [{"crash_id": crash_id, "unit_nbr": unit_nbr} for unit_nbr in (1, 2)]
        tables["units"] += [{**key, "veh_dmag_scl_1_id": level} for key in keys]
        tables["primary_person"] += [
            {**key, "death_cnt": int(crash_id == 1)} for key in keys
        ]
    tables["primary_person"] += [{"crash_id": 2, "unit_nbr": 1}] * 9
    tables["charges"] += [{"crash_id": 2, "unit_nbr": 1, "charge": "DWI"}] * 9
    tables["charges"] += [{"crash_id": 4, "charge": "DWI"}] * 6 + [
        {"crash_id": 5, "charge": "DWI"}
    ] * 600
    random.Random(1).shuffle(tables["units"])

    scored = (
        unusual_crash_reports(spark, write_tables(tmp_path, **tables))
        .toPandas()
        .set_index("crash_id")
    )
    assert set(scored.index) == {
        row["crash_id"] for records in tables.values() for row in records
    } - {None}
    assert list(scored.review[[1, 2, 3]]) == [True, True, False]
    assert scored.reason[1] == "deaths" and scored.reason[2] in ("persons", "charges")
    assert scored.score[5] > scored.score[4] + 3
    assert 0.008 <= scored.review.mean() <= 0.0101


@pytest.mark.parametrize(
    "query", [zip_risk_clusters, charge_wording_groups, unusual_crash_reports]
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert rows(query(spark, empty)) == []
