"""How much alcohol, speed, a two-wheeler, age and gender each change the odds of being hurt or killed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashworks.functions import conditions
from crashworks.functions.labels import is_true
from crashworks.operators.aggregates import sum_by
from crashworks.operators.weighted_joins import weighted_unit_join
from crashworks.schemas import UNIT_KEY
from crashworks.sources.tables import Source, read_tables

SENIOR_AGE = 65

_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-10


def casualty_odds_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an unpenalised logistic regression over all unit-person pairs.

    Five binary predictors and the outcome form a 64-cell contingency table. Spark computes the cell
    counts over the full tables, which suffice for an exact fit. ``odds_ratio`` is null for a term that
    never occurs, and for all terms if no unique finite fit exists.
    """
    units, persons = read_tables(spark, source, "units", "primary_person")
    vehicles = units.select(
        *UNIT_KEY,
        is_true(conditions.alcohol_factor()).alias("alcohol"),
        is_true(conditions.speed_factor()).alias("speed"),
        is_true(conditions.two_wheeler()).alias("two_wheeler"),
    )
    drivers = persons.select(
        *UNIT_KEY,
        is_true(conditions.plausible_age() >= SENIOR_AGE).alias("senior"),
        is_true(conditions.male()).alias("male"),
        is_true(conditions.casualty()).alias("casualty"),
    )
    terms = ["alcohol", "speed", "two_wheeler", "senior", "male"]
    cells = sorted(
        sum_by(weighted_unit_join(vehicles, drivers), *terms, "casualty").collect()
    )

    design = np.array(
        [[1, *[cell[term] for term in terms]] for cell in cells], np.int64
    ).reshape(-1, len(terms) + 1)
    counts = np.array([cell.n for cell in cells], np.int64)
    term_counts = counts @ design
    ratios = np.full(len(term_counts), np.nan)
    observed = term_counts > 0
    ratios[observed] = np.exp(
        _fit_logistic(
            design[:, observed],
            np.array([cell.casualty for cell in cells], float),
            counts,
        )
    )
    result = {
        "term": ["intercept", *terms],
        "examples": term_counts,
        "odds_ratio": pa.array(ratios, from_pandas=True),
    }
    return spark.createDataFrame(pa.table(result))


def _fit_logistic(
    design: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood coefficients with Newton's method. Return NaNs if they are not unique and finite."""
    num_terms = design.shape[1]
    coefficients = np.zeros(num_terms)
    for _ in range(_MAX_NEWTON_STEPS if num_terms else 0):
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        fisher_information = design.T @ (
            design * (weights * probabilities * (1 - probabilities))[:, None]
        )
        if np.linalg.matrix_rank(fisher_information) < num_terms:
            break
        step = np.linalg.solve(
            fisher_information, design.T @ (weights * (outcomes - probabilities))
        )
        coefficients += step
        if np.abs(step).max() < _TOLERANCE:
            return coefficients
    return np.full(num_terms, np.nan)
