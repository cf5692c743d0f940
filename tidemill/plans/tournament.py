"""Tournament queries over a football championship schema.

Tables (DataFrames, passed in a dict under these names):

- ``matches``: match_no, play_stage, play_date (``M/d/yyyy`` text), goal_score
  (``h-a`` text), decided_by (``P`` for a penalty shootout), venue_id,
  referee_id, stop1_sec (first-half stoppage seconds)
- ``match_sides``: match_no, team_id (the two countries of a match)
- ``appearances``: match_no, play_stage, player_gk (who kept goal)
- ``captains``: match_no, player_captain
- ``goals``: match_no, player_id
- ``bookings``: match_no, player_id, play_schedule (``NT`` or ``ST``)
- ``substitutions``: match_no, player_id, in_out (``I`` brought on), play_half, play_schedule
- ``shootout``: match_no, score_goal (``Y`` scored)
- ``players``: player_id, team_id, jersey_no, player_name, posi_to_play, playing_club
- ``referees``: referee_id, referee_name; ``asst_referees``: ass_ref_id, country_id
- ``countries``: country_id, country_name; ``venues``: venue_id, venue_name

Top-1 answers break ties on the smallest key, so every result is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]

SHOOTOUT = "P"
GOALKEEPER = "GK"
DEFENDER = "DF"
BROUGHT_ON = "I"
STOPPAGE = "ST"
NORMAL_TIME = "NT"


def tournament_start_date(t: Tables) -> DataFrame:
    """Earliest match date, parsed from month/day/year text."""
    return t["matches"].agg(F.min(F.try_to_date("play_date", "M/d/yyyy")).alias("start_date"))


def shootout_match_count(t: Tables) -> DataFrame:
    m = t["matches"]
    return m.agg(F.count_distinct(F.when(F.col("decided_by") == SHOOTOUT, F.col("match_no"))).alias("shootout_matches"))


def no_stoppage_matches(t: Tables) -> DataFrame:
    return t["matches"].where(F.col("stop1_sec") == 0).select("match_no", "play_date", "goal_score")


def substitutions_by_stage(t: Tables) -> DataFrame:
    subs = t["substitutions"].where(F.col("in_out") == BROUGHT_ON)
    return subs.join(t["matches"].select("match_no", "play_stage"), "match_no").groupBy("play_stage").agg(
        F.count(F.lit(1)).alias("number_of_subs")
    )


def stoppage_bookings(t: Tables) -> DataFrame:
    return t["bookings"].agg(F.count_if(F.col("play_schedule") == STOPPAGE).alias("stoppage_bookings"))


def _score_sides(score) -> tuple:
    parts = F.split(score, "-", -1)
    return F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")


def one_goal_wins(t: Tables) -> DataFrame:
    """Scores whose sides differ by exactly one goal, shootouts excluded; one row per match."""
    m = t["matches"]
    h, a = _score_sides(F.col("goal_score"))
    not_shootout = ~F.coalesce(F.col("decided_by") == SHOOTOUT, F.lit(False))
    return m.where(not_shootout & (F.abs(h - a) == 1)).select("goal_score")


def shootout_venues(t: Tables) -> DataFrame:
    m = t["matches"].where(F.col("decided_by") == SHOOTOUT).select("venue_id")
    return m.join(t["venues"], "venue_id").select("venue_id", "venue_name")


def biggest_shootout(t: Tables) -> DataFrame:
    """The shootout match with the most scored kicks (ties: smallest match number),
    with the names of its two countries joined by ', '."""
    shootouts = t["matches"].where(F.col("decided_by") == SHOOTOUT).select("match_no").distinct()
    scored = (
        t["shootout"].where(F.col("score_goal") == "Y")
        .join(shootouts, "match_no", "left_semi")
        .groupBy("match_no").agg(F.count(F.lit(1)).alias("kicks"))
    )
    best = scored.orderBy(F.col("kicks").desc(), F.col("match_no").asc()).limit(1)
    names = t["match_sides"].join(t["countries"], F.col("team_id") == F.col("country_id")).select("match_no", "country_name")
    sides = names.join(best.select("match_no"), "match_no", "left_semi").groupBy("match_no").agg(
        F.array_join(F.sort_array(F.collect_list("country_name")), ", ").alias("countries")
    )
    return best.join(sides, "match_no", "left").select(
        "match_no", F.when(F.col("countries") != "", F.col("countries")).alias("countries")
    )


def _of_country(t: Tables, players: DataFrame, country: str) -> DataFrame:
    """Players whose team is a country with this exact name."""
    ids = t["countries"].where(F.col("country_name") == country).select(F.col("country_id").alias("team_id"))
    return players.join(ids, "team_id", "left_semi")


def stage_goalkeepers(t: Tables, country: str, stage: str) -> DataFrame:
    """Name and jersey of a country's goalkeepers who kept goal in a match of ``stage``."""
    kept = t["appearances"].where(F.col("play_stage") == stage).select(F.col("player_gk").alias("player_id"))
    p = _of_country(t, t["players"].where(F.col("posi_to_play") == GOALKEEPER), country)
    return p.join(kept, "player_id", "left_semi").select("player_name", "jersey_no")


def club_players(t: Tables, country: str, club: str) -> DataFrame:
    p = _of_country(t, t["players"].where(F.col("playing_club") == club), country)
    return p.select(
        "player_id", "team_id", "jersey_no", "player_name", "posi_to_play", "playing_club"
    )


def team_goalkeepers(t: Tables, country: str) -> DataFrame:
    kept = t["appearances"].select(F.col("player_gk").alias("player_id"))
    p = _of_country(t, t["players"].where(F.col("posi_to_play") == GOALKEEPER), country)
    return p.join(kept, "player_id", "left_semi").select("player_name", "jersey_no", "playing_club")


def goals_by_position(t: Tables) -> DataFrame:
    g = t["goals"].join(t["players"], "player_id")
    return g.groupBy("team_id", "posi_to_play").agg(F.count(F.lit(1)).alias("total_goals")).where("total_goals > 0")


def defender_scorers(t: Tables) -> DataFrame:
    g = t["goals"].join(t["players"].where(F.col("posi_to_play") == DEFENDER), "player_id")
    return g.groupBy("player_name").agg(F.count(F.lit(1)).alias("total_goals"))


def _refereed(t: Tables) -> DataFrame:
    return t["matches"].select("match_no", "referee_id", "venue_id").join(t["referees"], "referee_id")


def referee_bookings(t: Tables) -> DataFrame:
    """Bookings per referee name, most first (counted per match, then summed per name)."""
    per_match = t["bookings"].groupBy("match_no").agg(F.count(F.lit(1)).alias("n"))
    joined = per_match.join(_refereed(t), "match_no")
    return joined.groupBy("referee_name").agg(F.sum("n").alias("total_bookings")).orderBy(F.col("total_bookings").desc())


def referee_booked_players(t: Tables) -> DataFrame:
    joined = t["bookings"].select("match_no", "player_id").join(_refereed(t), "match_no")
    return joined.groupBy("referee_name").agg(F.count_distinct("player_id").alias("booked_players")).orderBy(
        F.col("booked_players").desc()
    )


def referee_venues(t: Tables) -> DataFrame:
    joined = _refereed(t).join(t["venues"], "venue_id")
    return joined.groupBy("referee_name", "venue_name").agg(F.count(F.lit(1)).alias("number_of_matches")).orderBy(
        "referee_name"
    )


def top_assistant_country(t: Tables) -> DataFrame:
    joined = t["asst_referees"].join(t["countries"], "country_id")
    counted = joined.groupBy("country_id", "country_name").agg(F.count_distinct("ass_ref_id").alias("number_of_asst_refs"))
    return counted.orderBy(F.col("number_of_asst_refs").desc(), F.col("country_id").asc()).limit(1).select(
        "country_name", "number_of_asst_refs"
    )


def most_booked_match(t: Tables) -> DataFrame:
    counted = t["bookings"].groupBy("match_no").agg(F.count(F.lit(1)).alias("number_of_cards"))
    return counted.orderBy(F.col("number_of_cards").desc(), F.col("match_no").asc()).limit(1)


def goalkeeper_captaincies(t: Tables) -> DataFrame:
    keepers = t["players"].where(F.col("posi_to_play") == GOALKEEPER).select(F.col("player_id").alias("player_captain"))
    return t["captains"].join(keepers, "player_captain", "left_semi").agg(F.count(F.lit(1)).alias("gk_captains"))


def early_substitutes(t: Tables) -> DataFrame:
    subs = t["substitutions"].where(
        (F.col("in_out") == BROUGHT_ON) & (F.col("play_half") == 1) & (F.col("play_schedule") == NORMAL_TIME)
    )
    return subs.join(t["players"], "player_id").select("player_name")
