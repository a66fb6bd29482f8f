"""Bradley-Terry ratings of vehicle makes by how often they sustain less damage, adjusted for the opposing makes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, nullify_placeholders
from crashworks.models.bradley_terry import COARSE_PLAYERS, fit_strengths
from crashworks.operators.aggregates import count_by, union_by_name, sum_by
from crashworks.operators.ranking import with_global_ranks
from crashworks.plans.two_unit_crashes import pair_opposing_units
from crashworks.schemas import UNIT_KEY
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable


def contest_counts(units: DataFrame) -> DataFrame:
    """Count the two-unit crashes in which make ``winner`` was less damaged than make ``loser``."""
    unit_damage = (
        units.filter(all_not_null(UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg(
            F.min(nullify_placeholders("veh_make_id")).alias("make"),
            F.max(conditions.damage_level("veh_dmag_scl_1_id")).alias("level"),
        )
    )
    is_win = (F.col("own.make") != F.col("other.make")) & (
        F.col("own.level") < F.col("other.level")
    )
    contests = pair_opposing_units(unit_damage).filter(is_win)
    return count_by(
        contests, F.col("own.make").alias("winner"), F.col("other.make").alias("loser")
    )


def make_sturdiness_ratings(
    spark: SparkSession, source: Source, *, coarse_makes: int = COARSE_PLAYERS
) -> DataFrame:
    """Return wins, losses and Bradley-Terry strength for each make with at least one contest.

    The fit needs only pairwise counts, so the units table is scanned once.
    ``coarse_makes`` trades solver memory against the number of passes and does not change the result.
    """
    contests = ScratchTable(
        contest_counts(read_table(spark, source, "units")), "contests"
    )
    outcomes = union_by_name(
        contests.frame.select(F.col("winner").alias("make"), F.col("n").alias("wins")),
        contests.frame.select(F.col("loser").alias("make"), F.col("n").alias("losses")),
    )
    totals = sum_by(outcomes, "make", measures=["wins", "losses"]).fillna(0)
    makes = with_global_ranks(totals, {"player": "wins"}, "make").withColumn(
        "player", F.col("player") - 1
    )

    games = contests.frame
    for side in ("winner", "loser"):
        player_ids = makes.select(F.col("make").alias(side), "player")
        games = (
            games.join(player_ids, side)
            .withColumn(side, F.col("player"))
            .drop("player")
        )
    with ScratchTable(
        games, "games", last_player=F.max(F.greatest("winner", "loser"))
    ) as indexed_games:
        num_players = (
            indexed_games.metrics["last_player"] + 1 if indexed_games.rows else 0
        )
        strengths = fit_strengths(indexed_games.frame, num_players, coarse_makes)
    ratings = spark.createDataFrame(
        pa.table({"player": np.arange(num_players), "strength": strengths})
    )
    return makes.join(ratings, "player").drop("player")
