"""Realigned families and line histories against plain loops."""

import datetime
import random

from courtside import model
from courtside.plans import history, realign
from courtside.plans.store import Store


def test_realigned_lines(spark):
    """Made-up listings that omit players or name them twice."""
    rng, lines = random.Random(1), {}
    for name in ("per36", "family"):
        players = [p for p in range(30) for _ in range(rng.choice([0, 1, 1, 1, 2]))]
        lines[name] = [(n, "L", 2020, p) for n, p in enumerate(players, 1)]
    per36, family = (spark.createDataFrame(lines[n] * 2, "stat_id long, competition string, season int, player_id long") for n in lines)
    moved, unmatched = realign.realigned(per36, family)
    want, left = set(), {r[0] for r in lines["family"]}
    for player in range(30):
        pairs = zip(*([r[0] for r in lines[n] if r[3] == player] for n in ("per36", "family")))
        for stat_id, own in pairs:
            want.add((stat_id, own, player))
            left.remove(own)
    assert {(r.stat_id, r.own_stat_id, r.player_id) for r in moved.collect()} == want
    assert {r.stat_id for r in unmatched.collect()} == left


def test_realigning_again_changes_nothing(spark, small, tmp_path):
    first = realign.realign_families(spark, small, str(tmp_path / "a")).collect()
    assert any(r.misc_stat_id not in (None, r.stat_id) for r in first)
    assert all(r.ovr_before == r.ovr_after for r in first if r.stat_id == r.misc_stat_id == r.advanced_stat_id)
    again = realign.realign_families(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert again.where("misc_stat_id != stat_id OR advanced_stat_id != stat_id OR NOT ovr_before <=> ovr_after").count() == 0
    assert {tuple(r[:4]) for r in first} == {tuple(r[:4]) for r in again.collect()}
    for table in ("misc_lines", "advanced_lines"):
        stored = Store(spark, small).table(table).dropDuplicates(model.STAT_KEY).count()
        home = Store(spark, str(tmp_path / "a"))
        assert home.table(table).count() + home.table(f"unmatched_{table}").count() == stored


def test_line_versions(spark):
    rng, fetches, lines = random.Random(5), [], []
    day = datetime.datetime(2021, 1, 1)
    for url in ("u", "v", "w"):
        for n in range(rng.randint(1, 7)):
            fetches.append((len(fetches), url, day + datetime.timedelta(days=n)))
            for stat_id in range(6):
                if rng.random() < 0.8:
                    lines.append((fetches[-1][0], stat_id, rng.choice([1, 1, 1, 2]), {"GP": rng.choice(["7", "7", "8"]), "MIN": None}))
    want = set()
    for url in ("u", "v", "w"):
        own = [f for f in fetches if f[1] == url]
        for stat_id in range(6):
            listed = [next((l[2:] for l in lines if l[:2] == (f[0], stat_id)), None) for f in own]
            n = 0
            while n < len(own):
                end = n
                while end + 1 < len(own) and listed[end + 1] == listed[n]:
                    end += 1
                if listed[n]:
                    after = own[end + 1][2] if end + 1 < len(own) else None
                    ended = None if after is None else "revised" if listed[end + 1] else "withdrawn"
                    want.add((url, stat_id, listed[n][0], tuple(sorted(listed[n][1].items())), own[n][2], after, ended))
                n = end + 1
    got = history.line_versions(spark.createDataFrame(lines, "page_id long, stat_id long, player_id long, fields map<string,string>"),
                                spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp"))
    assert {(*r[:3], tuple(sorted(r.fields.items())), *r[4:]) for r in got.collect()} == want


def test_line_listed_twice_by_a_fetch(spark):
    """The first of equal numbers counts, also with NULL or no fields; made-up lines."""
    day = [datetime.datetime(2021, 1, n) for n in (1, 2, 3)]
    fetches = spark.createDataFrame([(n, "u", d) for n, d in enumerate(day)], "page_id long, url string, fetched_at timestamp")
    lines = [(0, 4, 1, 8, {"GP": "2"}), (0, 2, 1, 7, {"GP": None}), (1, 1, 1, 7, {"GP": None}), (1, 3, 1, 7, {"GP": "1"}),
             (2, 0, 1, 7, {}), (2, 5, 1, 7, {"GP": None}), (1, 0, 2, 9, None), (2, 1, 2, 9, None)]
    got = history.line_versions(spark.createDataFrame(lines, "page_id long, row_no int, stat_id long, player_id long, fields map<string,string>"), fetches, "row_no")
    assert sorted((r.stat_id, r.valid_from, r.player_id, r.fields, r.valid_to, r.ended) for r in got.collect()) == [
        (1, day[0], 7, {"GP": None}, day[2], "revised"), (1, day[2], 7, {}, None, None), (2, day[1], 9, None, None, None)]


def test_stored_history(spark, small, tmp_path):
    rows = history.stat_line_history(spark, small, str(tmp_path))
    assert {r.ended for r in rows.select("ended").distinct().collect()} >= {None, "revised"}
    assert rows.count() == rows.select("url", "stat_id", "valid_from").distinct().count()
