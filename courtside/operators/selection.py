"""Choose national-team rosters from adjusted ratings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside import model
from courtside.operators.ranking import rank_within_groups
from courtside.operators.scoring import selection_scores


def eligible_players(players: DataFrame) -> DataFrame:
    """Players who may be selected and the squad each belongs to.

    A player is eligible when tagged to a national team or holding a single
    nationality; untagged dual nationals are left out.  The squad is the tag,
    else the nationality (possibly NULL).
    """
    return (players.where(F.col("national_team").isNotNull() | F.col("nationality2").isNull())
                   .select("player_id",
                           F.coalesce("national_team", "nationality").alias("squad"),
                           F.col("national_team").isNotNull().alias("tagged")))


def squad_candidates(adjusted: DataFrame, players: DataFrame) -> DataFrame:
    """Eligible players with adjusted ratings: player, squad, tag flag and selection OVR."""
    return eligible_players(players).join(selection_scores(adjusted), "player_id")


def _rank_order() -> list:
    return [F.col("tagged").desc(), F.col("ovr").desc_nulls_last(), F.col("player_id").asc()]


def rank_players(candidates: DataFrame) -> DataFrame:
    """Rank every candidate within its squad: tagged first, then OVR (NULL last),
    then player id.  Adds ``squad_rank`` and ``squad_size``.  Uses the
    skew-safe distributed ranking, since one nation may hold a large share of
    all candidates."""
    return rank_within_groups(candidates, "squad", _rank_order(), "squad_rank", "squad_size")


def top_k_per_squad(candidates: DataFrame, k: int = model.ROSTER_MAX) -> DataFrame:
    """The ``k`` best-ranked candidates of every squad, with ``squad_rank``.

    ``row_number`` filtered by ``<= k`` is planned with a group limit before
    the shuffle, so each map task sends at most ``k`` rows per squad and a
    huge squad never reaches one task whole.
    """
    w = Window.partitionBy("squad").orderBy(*_rank_order())
    return (candidates.withColumn("squad_rank", F.row_number().over(w))
                      .where(F.col("squad_rank") <= k))


def squad_sizes(candidates: DataFrame) -> DataFrame:
    """Candidate and tagged counts per squad (partial aggregation)."""
    return candidates.groupBy("squad").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("tagged")).alias("tagged"))


def min_squad_size(candidates: DataFrame, n: int = model.ROSTER_MIN) -> DataFrame:
    """Squads with at least ``n`` candidates and their candidate count."""
    return (squad_sizes(candidates).where(F.col("candidates") >= n)
            .select("squad", "candidates"))


def select_rosters(candidates: DataFrame, k: int = model.ROSTER_MAX,
                   n: int = model.ROSTER_MIN) -> DataFrame:
    """Up to ``k`` players for every squad that has at least ``n`` candidates.

    Squads are counted after the group limit, which keeps as many rows of
    each as either number asks for: one pass over the candidates.
    """
    top = top_k_per_squad(candidates, max(k, n))
    size = F.count(F.lit(1)).over(Window.partitionBy("squad"))
    return (top.withColumn("_size", size)
               .where((F.col("_size") >= n) & (F.col("squad_rank") <= k))
               .select("squad", F.col("squad_rank").cast("int").alias("squad_rank"),
                       "player_id", "ovr"))


def squad_candidate_counts(ranked: DataFrame, k: int = model.ROSTER_MAX,
                           n: int = model.ROSTER_MIN) -> DataFrame:
    """Per squad: candidates, tagged candidates and how many would be selected."""
    s = squad_sizes(ranked)
    return s.withColumn("selected", F.when(F.col("candidates") >= n,
                                           F.least(F.col("candidates"), F.lit(k)))
                        .otherwise(F.lit(0)).cast("bigint"))


def choose_squads(choices: list[tuple[str | None, str | None]], k: int = model.ROSTER_MAX,
                  n: int = model.ROSTER_MIN) -> list[tuple[int, str, int, int]]:
    """Let players, best first, choose between their first and second nation.

    Each joins the first one that has under ``k`` players.  Nations that end
    with fewer than ``n`` are barred, and everyone chooses anew until none is left.
    Returns (player's index, squad, rank within it, 1 or 2 for the choice).
    """
    barred: set[str] = set()
    while True:
        sizes, placed = Counter(), []
        for player, nations in enumerate(choices):
            for choice, nation in enumerate(nations, 1):
                if nation is not None and nation not in barred and sizes[nation] < k:
                    sizes[nation] += 1
                    placed.append((player, nation, sizes[nation], choice))
                    break
        short = {nation for nation, size in sizes.items() if 0 < size < n}
        if not short:
            return placed
        barred |= short


def select_with_dual_nationals(scores: DataFrame, players: DataFrame, k: int = model.ROSTER_MAX,
                               n: int = model.ROSTER_MIN) -> DataFrame:
    """Rosters in which untagged dual nationals play for one of their two nations.

    Tagged players play for their tag only.  Of players with the same nations
    to choose from, at most the best ``2 * k`` find a place, whichever nations
    are barred: once one of them stays out, both nations are full for all who
    come later.  Only these go on to choose, in one task, so what it holds depends
    on the pairs of nations and not on the number of players.
    """
    tagged = F.col("national_team").isNotNull()
    candidates = scores.join(players, "player_id").select(
        "player_id", "ovr", tagged.alias("tagged"), F.coalesce("national_team", "nationality").alias("first"),
        F.when(~tagged, F.col("nationality2")).alias("second"))
    alike = Window.partitionBy("first", "second").orderBy(*_rank_order())
    contenders = (candidates.withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= 2 * k)
                  .repartition(1).sortWithinPartitions(*_rank_order()).select("player_id", "ovr", "first", "second"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [row for batch in batches for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False)]
        rows = [(squad, rank, held[i].player_id, held[i].ovr, choice)
                for i, squad, rank, choice in choose_squads([(row.first, row.second) for row in held], k, n)]
        yield pd.DataFrame(rows, columns=["squad", "squad_rank", "player_id", "ovr", "choice"])

    return contenders.mapInPandas(choose, "squad string, squad_rank int, player_id long, ovr double, choice int")
