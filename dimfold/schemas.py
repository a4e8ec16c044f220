"""Declared schemas of the fact feeds and of the tables the jobs maintain.

Class columns are plain strings checked against ``CLASS_LABELS``; history
columns are arrays of structs, oldest item first.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four class labels shared by the scoring and quality bands.
CLASS_LABELS = ("star", "good", "average", "bad")

SEASON_STATS = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("ast", T.FloatType()),
    ]
)

FILM = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("film", T.StringType()),
        T.StructField("filmid", T.StringType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
    ]
)

PLAYER_ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")

PLAYER_SEASONS = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in PLAYER_ATTRIBUTES]
    + [
        T.StructField("season", T.IntegerType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("ast", T.FloatType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PLAYERS = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in PLAYER_ATTRIBUTES]
    + [
        T.StructField("season_stats", T.ArrayType(SEASON_STATS)),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("years_since_last_season", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("current_season", T.IntegerType()),
    ]
)

PLAYERS_SCD = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("start_season", T.IntegerType()),
        T.StructField("end_season", T.IntegerType()),
        T.StructField("current_season", T.IntegerType()),
    ]
)

ACTOR_FILMS = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("film", T.StringType()),
        T.StructField("filmid", T.StringType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACTORS = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("films", T.ArrayType(FILM)),
        T.StructField("avg_rating", T.FloatType()),
        T.StructField("quality_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("current_year", T.IntegerType()),
    ]
)

ACTORS_SCD = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("quality_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("current_year", T.IntegerType()),
    ]
)
