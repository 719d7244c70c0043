"""Stat-line consolidation and the 41 model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import model
from courtside.functions import scalars as S
from courtside.sources.tables import distinct_stat_lines

# Feature columns copied unchanged from each family.
_PER36_COPIED = ["minutes", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "tov", "pf",
                 "orb", "drb", "ast", "stl", "blk"]
_MISC_COPIED = ["ast_to", "stl_to", "ft_fga", "win_pct"]
_ADV_COPIED = ["ts_pct", "efg_pct", "total_s_pct", "orb_pct", "drb_pct", "trb_pct", "ast_pct",
               "tov_pct", "stl_pct", "blk_pct", "usg_pct", "ppr", "pps", "ortg", "drtg", "per"]


def two_point(per36: DataFrame) -> DataFrame:
    """Add two-point makes, attempts and rate to per-36 rows."""
    return per36.withColumns({
        "fg2m": (F.col("fgm") - F.col("fg3m")).cast("double"),
        "fg2a": (F.col("fga") - F.col("fg3a")).cast("double"),
    }).withColumn("fg2_pct", S.safe_ratio("fg2m", "fg2a"))


def two_point_rates(per36: DataFrame) -> DataFrame:
    """Two-point makes, attempts and rate of every distinct per-36 line."""
    return (two_point(distinct_stat_lines(per36))
            .select(*model.STAT_KEY, "player_id", "fg2m", "fg2a", "fg2_pct"))


def consolidate_stats(per36: DataFrame, misc: DataFrame, advanced: DataFrame,
                      players: DataFrame, positions: DataFrame) -> DataFrame:
    """Inner-join the three families on the stat key, then player, then position.

    The three families are de-duplicated and joined on the same key, so they
    are hash-partitioned once on it and the joins run without further
    exchanges.  The player join shuffles on ``player_id``.  No side is forced
    into a broadcast: the planner broadcasts a side (the position sheet, say)
    only when its measured size is under the session's broadcast threshold,
    and adaptive execution re-checks that with runtime sizes.
    """
    p = distinct_stat_lines(per36).select(
        *model.STAT_KEY, "player_id", "games", "minutes", "fgm", "fga", *_PER36_COPIED[1:])
    m = distinct_stat_lines(misc).select(*model.STAT_KEY, *_MISC_COPIED)
    a = distinct_stat_lines(advanced).select(*model.STAT_KEY, *_ADV_COPIED)
    pl = players.select("player_id", F.col("pos").alias("_pos"), "height",
                        F.col("weight").alias("_weight"), "birth_date")
    pos = positions.select(F.col("pos").alias("_pos"), "pos_value")
    return (p.join(m, model.STAT_KEY).join(a, model.STAT_KEY)
             .join(pl, "player_id").join(pos, "_pos"))


def total_minutes() -> Column:
    """Minutes over all games of a per-36 line."""
    return (F.col("games") * F.col("minutes")).cast("double")


def derive_features(joined: DataFrame) -> DataFrame:
    """Project the key, total minutes and the 41 features of consolidated lines."""
    f = two_point(joined)
    cols = {
        "stat_id": F.col("stat_id"), "competition": F.col("competition"),
        "season": F.col("season"), "player_id": F.col("player_id"),
        "total_minutes": total_minutes(),
    }
    for name in model.FEATURES:
        cols[name] = F.col(name)
    cols["weight"] = S.impute_weight("_weight", "height")
    cols["age"] = S.season_age("season", "birth_date").cast("double")
    cols["height"] = F.col("height").cast("int")
    for name in model.FEATURES:
        if name not in ("height",):
            cols[name] = cols[name].cast("double")
    return f.select(*[c.alias(n) for n, c in cols.items()])


def consolidated_features(per36: DataFrame, misc: DataFrame, advanced: DataFrame,
                          players: DataFrame, positions: DataFrame) -> DataFrame:
    """One row of 41 model features per consolidated stat line (no minutes filter)."""
    return derive_features(consolidate_stats(per36, misc, advanced, players, positions))


def min_exposure(features: DataFrame, minutes: float = model.MIN_TOTAL_MINUTES) -> DataFrame:
    """Keep lines whose total minutes (games x minutes) reach ``minutes``."""
    return features.where(F.col("total_minutes") >= F.lit(float(minutes)))


def season_ages(per36: DataFrame, players: DataFrame) -> DataFrame:
    """Player age for the season of every distinct per-36 line with a stored player."""
    return (distinct_stat_lines(per36).select(*model.STAT_KEY, "player_id")
            .join(players.select("player_id", "birth_date"), "player_id")
            .select(*model.STAT_KEY, "player_id",
                    S.season_age("season", "birth_date").alias("age")))


def impute_weights(players: DataFrame) -> DataFrame:
    """Stored weight or 2.7 x height, and that weight rounded half to even for export."""
    w = S.impute_weight("weight", "height")
    return players.select("player_id", w.alias("weight"),
                          F.bround(w, 0).cast("bigint").alias("export_weight"))
