"""Squad selection and the distributed ranking."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside import model
from courtside.operators import selection as SE
from courtside.operators.ranking import rank_within_groups, sequence_number


def build(spark, players):
    """players: (player_id, nationality, nationality2, national_team, ovr)."""
    prow = [(pid, nat, nat2, tag) for pid, nat, nat2, tag, _ in players]
    p = spark.createDataFrame(prow, "player_id long, nationality string, nationality2 string, "
                                    "national_team string")
    arow = [(pid,) + (float(ovr),) * 15 for pid, _, _, _, ovr in players]
    a = spark.createDataFrame(arow, "player_id long, " +
                              ", ".join(f"{c} double" for c in model.RATING_COLS))
    return SE.squad_candidates(a, p)


def squad(name, n, start, ovr=None):
    return [(start + i, name, None, None, (ovr if ovr is not None else 50 + i))
            for i in range(n)]


def test_squad_sizes(spark):
    players = (squad("A", 7, 100) + squad("B", 8, 200) + squad("C", 12, 300)
               + squad("D", 13, 400))
    got = SE.select_rosters(build(spark, players)).groupBy("squad").count().collect()
    assert {r.squad: r["count"] for r in got} == {"B": 8, "C": 12, "D": 12}


def test_tagged_player_ranks_first(spark):
    players = squad("A", 13, 1)
    players[0] = (1, "A", None, "A", 50)      # the weakest, tagged
    got = {r.player_id: r.squad_rank for r in SE.select_rosters(build(spark, players)).collect()}
    assert got[1] == 1
    assert 2 not in got and len(got) == 12


def test_untagged_dual_national_is_not_eligible(spark):
    players = squad("A", 8, 1)
    players[3] = (4, "A", "B", None, 53)
    assert SE.select_rosters(build(spark, players)).count() == 0


def test_ties_break_by_player_id(spark):
    players = squad("A", 8, 10, ovr=60)
    got = SE.select_rosters(build(spark, players)).orderBy("squad_rank").collect()
    assert [r.player_id for r in got] == list(range(10, 18))


def test_null_squad_is_one_group(spark):
    players = [(i, None, None, None, 40 + i) for i in range(1, 10)]
    got = SE.select_rosters(build(spark, players)).collect()
    assert len(got) == 9 and {r.squad for r in got} == {None}


def brute_rank(df, group, order):
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("expected", F.row_number().over(w))


def test_distributed_rank_matches_window_on_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One group holds about half of all rows; NULL is a group too.
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        rows.append((i, g, rnd.choice([None, 1.0, 2.0, 3.5]), rnd.random() < 0.2))
    df = spark.createDataFrame(rows, "id long, g string, v double, t boolean").repartition(7)
    order = [F.col("t").desc(), F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = rank_within_groups(df, "g", order, "rank", "size", num_partitions=16)
    exp = brute_rank(df, "g", order)
    joined = got.join(exp.select("id", "expected"), "id")
    assert joined.count() == 3000
    assert joined.where(F.col("rank") != F.col("expected")).count() == 0
    sizes = {r.g: r.size for r in got.select("g", "size").distinct().collect()}
    counts = {r.g: r["count"] for r in df.groupBy("g").count().collect()}
    assert sizes == counts


def test_sequence_number_is_a_total_order(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "id long, k long")
    got = sequence_number(df, [F.col("k"), F.col("id")], "n", num_partitions=5).collect()
    ordered = sorted(got, key=lambda r: (r.k, r.id))
    assert [r.n for r in ordered] == list(range(1, 501))


def test_roster_plan_limits_before_the_shuffle(spark):
    cands = build(spark, squad("A", 20, 1))
    plan = SE.top_k_per_squad(cands)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
