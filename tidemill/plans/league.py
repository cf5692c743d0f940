"""League table from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_WIN = 3
POINTS_DRAW = 1


def standings(results: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals, points and position per team.

    ``results``: ``home, away, home_goals, away_goals``. Each match becomes
    two team rows (no join), aggregated per team; position is 1 + the number
    of teams strictly ahead on points, goal difference, then goals scored.
    The ranking window runs over one row per team.
    """
    sides = F.array(
        F.struct(F.col("home").alias("team"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
        F.struct(F.col("away").alias("team"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")),
    )
    rows = results.select(F.inline(sides))
    table = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
    )
    table = table.withColumns(
        {
            "goal_diff": F.col("goals_for") - F.col("goals_against"),
            "points": (F.col("won") * POINTS_WIN + F.col("drawn") * POINTS_DRAW).cast("long"),
        }
    )
    w = Window.orderBy(F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc())
    return table.withColumn("position", F.rank().over(w).cast("int")).select(
        "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "position"
    )
