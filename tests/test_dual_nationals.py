"""Rosters with dual nationals equal a plain loop over all players."""

import random

import pytest

from courtside.operators import selection as SE
from courtside.plans import rosters


def by_turns(players, most=12, least=8):
    """players: (player_id, nationality, nationality2, national_team, ovr); every one of them chooses."""
    players = sorted(players, key=lambda p: (p[3] is None, p[4] is None, -(p[4] or 0), p[0]))
    barred = []
    while True:
        squads, rows = {}, set()
        for player_id, one, two, tag, ovr in players:
            for choice, nation in [(1, tag)] if tag is not None else [(1, one), (2, two)]:
                if nation is None or nation in barred or len(squads.get(nation, [])) == most:
                    continue
                squads.setdefault(nation, []).append(player_id)
                rows.add((nation, len(squads[nation]), player_id, ovr, choice))
                break
        short = [nation for nation, squad in squads.items() if len(squad) < least]
        if not short:
            return rows
        barred += short


def selected(spark, players):
    people = spark.createDataFrame([p[:4] for p in players],
                                   "player_id long, nationality string, nationality2 string, national_team string")
    scores = spark.createDataFrame([(p[0], p[4]) for p in players], "player_id long, ovr double")
    return [tuple(r) for r in SE.select_with_dual_nationals(scores, people).collect()]


@pytest.mark.parametrize("seed", range(6))
def test_equals_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    nations = [None, "", *"ABCDEFGHIJ"[: 3 + seed]]
    weights = [1, 1, *(12 // (i + 1) + 1 for i in range(len(nations) - 2))]  # some nations fall short
    pick = lambda: rng.choices(nations, weights)[0]
    players = [(i, pick(), pick() if rng.random() < 0.5 else None, pick() if rng.random() < 0.1 else None,
                None if rng.random() < 0.05 else float(rng.randint(40, 60))) for i in range(rng.choice([30, 90, 400]))]
    got = selected(spark, players)
    assert len(got) == len(set(got)) and set(got) == by_turns(players)


def test_barred_nation_frees_its_players(spark):
    players = [(i, "A", "B", None, 90.0 - i) for i in range(5)] + [(i, "B", None, None, 50.0) for i in range(10, 18)]
    got = selected(spark, players)
    assert {(squad, player_id, choice) for squad, _, player_id, _, choice in got} == (
        {("B", i, 2) for i in range(5)} | {("B", i, 1) for i in range(10, 17)})


def test_nations_that_fall_short_together_are_barred_together(spark):
    players = [(i, "A", "B", None, 90.0) for i in range(5)] + [(i, "B", None, None, 50.0) for i in range(10, 14)]
    assert selected(spark, players) == []


def test_no_players(spark):
    assert selected(spark, [(1, None, None, None, 50.0)]) == []


def test_stored_players(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = {r.player_id: r.ovr for r in rosters.ratings.selection_scores(spark, root).collect()}
    people = [(r.player_id, r.nationality, r.nationality2, r.national_team, scores[r.player_id])
              for r in spark.read.parquet(f"{root}/players.parquet").collect() if r.player_id in scores]
    got = {tuple(r) for r in rosters.rosters_with_dual_nationals(spark, root).collect()}
    assert got == by_turns(people) and got
