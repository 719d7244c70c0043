"""Navigation, URL tags and the page cutoff on made-up pages and URLs."""


from courtside.plans import pages as PG
from courtside.sources import crawl as CR
from courtside.sources.html import table_rows

H = "https://hoopsdata.example.net"


def options(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, label string, option_no int, text string, value string")


def nav(spark, wc_years, og_years, leagues=()):
    rows = []
    for i, y in enumerate(wc_years, start=1):
        rows.append((2, f"{H}/national/tournament/2/World-Cup/rosters", "Year:", i, str(y),
                     f"/national/tournament/2/World-Cup/{300 + i}/rosters"))
    for i, y in enumerate(og_years, start=1):
        rows.append((4, f"{H}/national/tournament/1/Olympic-Games/rosters", "Year:", i, str(y),
                     f"/national/tournament/1/Olympic-Games/{400 + i}/rosters"))
    for pid, i, name in leagues:
        rows.append((pid, f"{H}/international/leagues/g/2020", "League:", i, name,
                     f"/international/league/{pid}{i}/{name}/players/{i}"))
    return options(spark, rows)


def test_latest_edition_prefers_later_year_then_olympics(spark):
    got = CR.latest_edition(nav(spark, [2023, 2019, 2014], [2024, 2016]), 2021).collect()
    assert [(r.event, r.year) for r in got] == [("World-Cup", 2019)]
    got = CR.latest_edition(nav(spark, [2016, 2010], [2016, 2012]), 2021).collect()
    assert [(r.event, r.year, r.roster_path) for r in got] == [
        ("Olympic-Games", 2016, "/national/tournament/1/Olympic-Games/401/rosters")]


def test_source_manifest_order(spark):
    opts = nav(spark, [2019], [2016], leagues=[(9, 2, "B-Liga"), (9, 1, "A-Cup"), (7, 1, "C")])
    got = CR.source_manifest(opts, 2021).orderBy("source_rank").collect()
    assert [r.source_rank for r in got] == list(range(1, 9))
    assert got[0].roster_url == f"{H}/national/tournament/2/World-Cup/301/rosters"
    assert got[0].stats_url == f"{H}/national/tournament/2/World-Cup/301/stats/2019"
    assert got[1].stats_url == f"{H}/nba/stats/2019"
    assert got[4].roster_url == f"{H}/dleague/players/2020"
    assert [r.roster_url.split("/")[6] for r in got[5:]] == ["C", "A-Cup", "B-Liga"]
    assert got[6].stats_url == f"{H}/international/league/91/A-Cup/stats/2020"
    assert got[6].roster_url == f"{H}/international/league/91/A-Cup/players/1/2020"


def test_tag_competition(spark):
    urls = spark.createDataFrame([
        (1, f"{H}/nba/stats/2019/Per_36/All/player/All/asc/3"),
        (2, f"{H}/international/league/1/X-Liga/stats/2020/Misc_Stats/All/All/player/All/asc/1"),
        (3, f"{H}/national/tournament/2/World-Cup/398/rosters"),
        (4, f"{H}/dleague/players/2020"),
        (5, f"{H}/news/1"),
        (6, f"{H}/international/league/1/X-Liga/players/5/2020"),
    ], "page_id long, url string")
    got = {r.page_id: (r.kind, r.competition, r.season)
           for r in CR.tag_competition(urls).collect()}
    assert got == {1: ("nba", "NBA", 2019), 2: ("international", "X-Liga", 2020),
                   3: ("national", "World-Cup", None), 4: ("dleague", "DLeague", 2020),
                   6: ("international", "X-Liga", 2020)}


def test_page_cutoff_stops_at_first_short_page(spark):
    rows = []
    urls = []
    pid = 0
    counts = {"Per_36": [100, 100, 40, 0], "Misc_Stats": [100, 70, 100], "Advanced_Stats": [100, 100]}
    for fam, per_page in counts.items():
        for page, n in enumerate(per_page, start=1):
            pid += 1
            urls.append((pid, f"{H}/nba/stats/2019/{fam}/All/player/All/asc/{page}"))
            rows += [(pid, 0, r) for r in range(n)] or [(pid, 0, None)]
    u = spark.createDataFrame(urls, "page_id long, url string")
    r = spark.createDataFrame(rows, "page_id long, table_no int, row_no int")
    kept = PG.cutoff_pages(PG.stats_page_counts(r, u)).collect()
    assert sorted((k.family, k.page, k.rows) for k in kept) == [
        ("Advanced_Stats", 1, 100), ("Advanced_Stats", 2, 100),
        ("Misc_Stats", 1, 100), ("Misc_Stats", 2, 70),
        ("Per_36", 1, 100), ("Per_36", 2, 100)]


def test_loaded_flags_check_only_per36(spark):
    manifest = spark.createDataFrame(
        [(2, "nba", f"{H}/nba/players/2019", f"{H}/nba/stats/2019"),
         (3, "nba", f"{H}/nba/players/2020", f"{H}/nba/stats/2020")],
        "source_rank int, kind string, roster_url string, stats_url string")
    per36 = spark.createDataFrame([("NBA", 2019)], "competition string, season int")
    got = {r.source_rank: r.loaded for r in PG.loaded_flags(manifest, per36).collect()}
    assert got == {2: True, 3: False}


def test_bare_site_section_is_not_a_source(spark):
    urls = [(1, "https://h.example/nba"), (2, "https://h.example/nba/players/2020")]
    tagged = CR.tag_competition(spark.createDataFrame(urls, "page_id long, url string"))
    assert [tuple(r) for r in tagged.collect()] == [(2, "nba", "NBA", 2020)]


def test_cutoff_counts_rows_with_ids(spark):
    """A body row without a player link is no line, so the first page is already short."""
    def page(ids):
        rows = "".join(f'<tr><td>{i}</td><td><a href="/player/x/Summary/{i}">x</a></td></tr>' for i in ids)
        return f'<table class="tablesaw"><tr><th>#</th><th>Player</th></tr>{rows}<tr><td>Total</td><td>-</td></tr></table>'
    docs = [(n, f"https://h.example/nba/stats/2020/Per_36/All/player/All/asc/{n}", page(ids)) for n, ids in ((1, [1, 2]), (2, [3]))]
    pages = spark.createDataFrame(docs, "page_id long, url string, html string")
    kept = PG.cutoff_pages(PG.stats_page_counts(CR.stat_rows(table_rows(pages), pages), pages), page_size=3)
    assert [(r["page"], r["rows"]) for r in kept.collect()] == [(1, 2)]


def test_placeholder_is_zero_in_statistics_and_missing_in_rosters(spark):
    urls = [(1, f"{H}/nba/stats/2020/Per_36/All/player/All/asc/1"), (2, f"{H}/nba/players/2020"), (3, f"{H}/nba/news/1")]
    cells = [(page, 0, 0, col, text) for page in (1, 2, 3) for col, text in enumerate([" - ", "7", None])]
    got = CR.replace_placeholder(spark.createDataFrame(cells, "page_id long, table_no int, row_no int, col_no int, text string"),
                                 spark.createDataFrame(urls, "page_id long, url string"))
    assert {(r.page_id, r.col_no, r["value"]) for r in got.collect()} == {
        (1, 0, "0"), (1, 1, "7"), (1, 2, None), (2, 0, None), (2, 1, "7"), (2, 2, None)}
