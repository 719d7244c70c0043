"""Jobs without reference SQL, checked against brute-force Python or by properties."""

import glob
import json
import re
import tempfile
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from courtside import model
from courtside.operators import export
from courtside.plans import audit, league, pages, players, rosters
from courtside.plans.store import Store


def current_pages(spark, root):
    """Brute-force choice of one fetch per URL (status 200, html present)."""
    best = {}
    for r in Store(spark, root).crawl.collect():
        if r.http_status != 200 or r.html is None:
            continue
        key = (r.fetched_at, r.page_id)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r)
    return [v[1] for v in best.values()]


def test_player_ids_from_links(spark, small):
    import html as htmllib
    expected = set()
    for p in current_pages(spark, small):
        for href in re.findall(r'<a\s+href="([^"]*)"', p.html):
            href = htmllib.unescape(href)
            if "/player/" in href:
                tail = href.rsplit("/", 1)[-1]
                expected.add((p.page_id, href, int(tail) if tail.isdigit() else None))
    got = {tuple(r) for r in pages.player_ids_from_links(spark, small).collect()}
    assert got == expected


def test_conform_stat_rows_counts_null_measures(spark, small):
    cohort = {r.page_id: (r.competition, r.season)
              for r in pages.tag_competition(spark, small).collect()}
    by_key = {}
    for r in pages.stat_rows(spark, small).collect():
        by_key.setdefault((r.family, r.stat_id) + cohort[r.page_id], []).append(r)
    conformed = pages.conform_stat_rows(spark, small).collect()
    assert len(conformed) > 0
    for c in conformed:
        candidates = by_key[(c.family, c.stat_id, c.competition, c.season)]
        r = min(candidates, key=lambda x: (x.page, x.page_id, x.row_no))
        schema = model.FAMILY_SCHEMAS[c.family]
        nulls = 0
        for name, header in model.FAMILY_HEADERS[c.family].items():
            text = (r.fields or {}).get(header)
            text = None if text is None else text.strip()
            if text == "-":
                text = "0"
            kind = schema[name].dataType.simpleString()
            try:
                if text is None or text == "":
                    raise ValueError
                float(text) if kind == "double" else int(text)
            except ValueError:
                nulls += 1
        assert c.null_measures == nulls


def test_unknown_teams_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = {r.name for r in Store(spark, root).teams.collect()}
    selected = rosters.national_rosters(spark, root).collect()
    expected = {(r.player_id, r.squad) for r in selected if r.squad not in names}
    got = {tuple(r) for r in audit.check_unknown_teams(spark, root).collect()}
    assert got == expected and any(s is None for _, s in got)


def test_league_file_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="league-")
    sizes = league.export_league_file(spark, root, out).collect()
    doc = json.load(open(glob.glob(f"{out}/2020-21.json/part-*")[0]))
    assert doc["version"] == 36 and doc["startingSeason"] == 2021
    tids = [t["tid"] for t in doc["teams"]]
    assert tids == list(range(len(tids)))
    held = Counter(p["tid"] for p in doc["players"])
    assert {(r.tid, r.name, r.players, r.below_minimum) for r in sizes} == {
        (t["tid"], t["name"], held[t["tid"]], held[t["tid"]] < 8) for t in doc["teams"]}
    assert {p["tid"] for p in doc["players"]} <= set(tids)
    for p in doc["players"]:
        assert len(p["ratings"]) == 1
        assert all(isinstance(v, int) and 0 <= v <= 100 for v in p["ratings"][0].values())
    keys = [s["key"] for s in doc["gameAttributes"]]
    assert len(keys) == 17 and keys[2] == "numGames"
    assert doc["gameAttributes"][2]["value"] == len(tids) - 1
    n_selected = rosters.national_rosters(spark, root).count()
    rejected = spark.read.parquet(f"{out}/rejected_players.parquet").count()
    assert len(doc["players"]) + rejected == n_selected


def test_players_left_out_of_the_league_file(spark):
    """Every reason is named, and a player is either exported or left out."""
    rosters_ = spark.createDataFrame(
        [(1, "Spain", 1), (2, None, 1), (3, "Spain", 2), (4, "Atlantis", 1)],
        "player_id long, squad string, squad_rank int")
    players_ = spark.createDataFrame(
        [(1, date(1990, 1, 1)), (2, None), (3, date(1991, 1, 1)), (4, date(1992, 1, 1))],
        "player_id long, birth_date date").selectExpr(
        "*", "'A' name", "'C' pos", "80 height", "CAST(NULL AS double) weight",
        "'Rome' birth_city", "'Spain' nationality", "CAST(NULL AS string) college")
    adjusted = spark.createDataFrame([(1,), (2,), (3,), (4,)], "player_id long").select(
        "player_id", *[F.when(F.col("player_id") != 3, F.lit(50.5)).alias(c) for c in model.RATING_COLS])
    tids = spark.createDataFrame([("Spain", 0)], "name string, tid int")
    selected = export.selected_players(rosters_, players_, adjusted, tids)
    assert {r.player_id: r.reason for r in export.rejected_players(selected).collect()} == {
        2: "squad is not a known team; no birth date", 3: "a rating is NULL",
        4: "squad is not a known team"}
    [row] = export.player_records(selected).collect()
    assert (row.player_id, row.tid, row.weight, row.college, row.ratings.hgt) == (1, 0, 216, "", 50)


def test_roster_load_properties(spark, small):
    out = tempfile.mkdtemp(prefix="players-")
    loaded = players.ingest_player_rosters(spark, small, out)
    stored = Store(spark, small).players
    assert loaded.groupBy("player_id").count().where("count > 1").count() == 0
    assert loaded.where(F.col("player_id").isNull()).count() == 0
    assert loaded.where(F.col("pos").isin(*model.POSITION_RECODES)).count() == 0
    mismatched = loaded.where(
        F.col("national_team").isNotNull() & F.col("nationality").isNotNull()
        & F.col("nationality2").isNotNull() & (F.col("national_team") != F.col("nationality"))
        & (F.col("national_team") != F.col("nationality2")))
    assert mismatched.count() == 0
    # Stored players survive unless the tag check removes them.
    kept = stored.join(loaded.select("player_id"), "player_id", "left_anti")
    assert kept.where(~(F.col("national_team").isNotNull() & F.col("nationality2").isNotNull()
                        & (F.col("national_team") != F.col("nationality"))
                        & (F.col("national_team") != F.col("nationality2")))).count() == 0
    assert loaded.count() > stored.count()
