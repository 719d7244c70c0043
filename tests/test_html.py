"""HTML extraction: round trips of rows rendered by the test, and odd markup.

All page content here is made up for the test.
"""

import html as htmllib
import tracemalloc

from pyspark.sql import functions as F

from courtside.plans import players as PL
from courtside.sources import crawl as CR
from courtside.sources import html as H

HEAD = ["#", "Player", "GP", "MIN", "FG%"]


def render(rows, scoreboard=True, table_class="tablesaw compact"):
    parts = ["<!DOCTYPE html><html><head><script>var x = '<table>';</script></head><body>"]
    if scoreboard:
        parts.append('<div class="scoreboard"><table class="tablesaw"><tr><th>Leader</th>'
                     "<th>Value</th></tr><tr><td>Somebody</td><td>9</td></tr></table></div>")
    parts.append(f'<table class="{table_class}"><thead><tr>')
    parts += [f"<th>{htmllib.escape(h)}</th>" for h in HEAD]
    parts.append("</tr></thead><tbody>")
    for sid, name, pid, gp, mins, pct in rows:
        parts.append(f"<tr><td>{sid}</td><td><a href=\"/player/{htmllib.escape(name)}/Summary/"
                     f"{pid}\">{htmllib.escape(name)}</a></td><td>{gp}</td><td>{mins}</td>"
                     f"<td>{pct}</td></tr>")
    parts.append("</tbody></table></body></html>")
    return "".join(parts)


ROWS = [(1, "Ana O'Neil", 101, "12", "30.5", "0.5"),
        (2, "Bé & Co", 102, "-", "", "0.25"),
        (3, "Zoë  Two  Spaces", 103, "3", "7", "-")]


def pages_df(spark, docs):
    return spark.createDataFrame(docs, "page_id long, url string, html string")


def test_round_trip_of_a_statistics_page(spark):
    url = "https://hoopsdata.example.net/nba/stats/2019/Per_36/All/player/All/asc/1"
    pages = pages_df(spark, [(1, url, render(ROWS))])
    rows = H.table_rows(pages)
    got = CR.stat_rows(rows, pages.select("page_id", "url")).orderBy("row_no").collect()
    assert [(r.stat_id, r.player_id) for r in got] == [(1, 101), (2, 102), (3, 103)]
    assert got[1].fields == {"GP": "-", "MIN": "", "FG%": "0.25"}
    assert all(r.family == "Per_36" and r.page == 1 for r in got)
    cells = CR.cells_of(rows).where("col_no = 1").orderBy("row_no").collect()
    assert [c.text for c in cells] == ["Ana O'Neil", "Bé & Co", "Zoë  Two  Spaces"]
    assert cells[0].header == "Player" and cells[0].links[0].href.endswith("/101")


def test_scoreboard_is_skipped_and_tables_are_numbered(spark):
    pages = pages_df(spark, [(1, "u", render(ROWS, scoreboard=True)),
                             (2, "v", render(ROWS, scoreboard=False))])
    got = H.table_rows(pages).groupBy("page_id").agg(F.collect_set("table_no").alias("t"))
    assert {r.page_id: r.t for r in got.collect()} == {1: [0], 2: [0]}


def test_truncated_and_broken_markup(spark):
    full = render(ROWS)
    cut = full[: full.index("<tr><td>3</td>") + 30]
    pages = pages_df(spark, [(1, "u", cut), (2, "v", "<html><body><p>no tables"),
                             (3, "w", None), (4, "x", "<<<>>></td></tr>")])
    got = H.table_rows(pages).where(F.col("row_no").isNotNull()).collect()
    assert sorted((r.page_id, r.row_no) for r in got) == [(1, 0), (1, 1), (1, 2)]


def test_empty_table_is_reported(spark):
    pages = pages_df(spark, [(1, "u", render([], scoreboard=False))])
    got = H.table_rows(pages).collect()
    assert len(got) == 1 and got[0].row_no is None and got[0].table_no == 0


def test_options_follow_their_label(spark):
    doc = ("<html><body><label> Year: </label><select>"
           "<option value=\"/a/1/rosters\">2019</option><option value='/a/2'> 2023 </option>"
           "</select><label>Other:</label><select><option value='z'>z</option></select>"
           "<label>League:</label> <select><option value=\"/l/A&amp;B\">A &amp; B</option>"
           "</select></body></html>")
    pages = pages_df(spark, [(5, "u", doc)])
    got = [(r.label, r.option_no, r.text, r.value) for r in
           H.options(pages).orderBy("label", "option_no").collect()]
    assert got == [("League:", 1, "A & B", "/l/A&B"), ("Year:", 1, "2019", "/a/1/rosters"),
                   ("Year:", 2, "2023", "/a/2")]


def test_roster_rows_take_links(spark):
    doc = ('<html><body><table class="tablesaw"><thead><tr><th>Player</th><th>College</th>'
           "<th>Nationality</th></tr></thead><tbody>"
           '<tr><td><a href="/player/A/Summary/7">A</a></td><td><a href="/ncaa/x/1">Uni</a></td>'
           '<td><a href="/info/nationality/1/X">X</a><br><a href="/info/nationality/2/Y">Y</a>'
           '<a href="/info/nationality/3/Z">Z</a></td></tr>'
           "<tr><td>no link</td><td></td><td></td></tr></tbody></table></body></html>")
    pages = pages_df(spark, [(1, "https://h/nba/players/2019", doc)])
    got = CR.roster_rows(H.table_rows(pages), pages.select("page_id", "url")).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.player_id, r.college, r.nationality, r.nationality2) == (7, "Uni", "X", "Y")
    assert r.fields["Player"] == "A"


def test_latest_fetch_choice(spark):
    import datetime as dt
    t = dt.datetime(2021, 1, 5)
    crawl = spark.createDataFrame([
        (1, "u", t, 200, "<html></html>"),
        (2, "u", t + dt.timedelta(days=1), 503, None),
        (3, "u", t + dt.timedelta(days=2), 200, "<html><td>cut"),
        (4, "v", t, 200, "<html></HTML>\n "),
        (5, "v", t, 200, "<html></html>"),
    ], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    got = {r.url: r.page_id for r in CR.latest_fetches(crawl).collect()}
    assert got == {"u": 1, "v": 5}
    loose = {r.url: r.page_id for r in CR.latest_fetches(crawl, require_complete=False).collect()}
    assert loose == {"u": 3, "v": 5}


def test_void_element_does_not_hide_later_tables():
    page = '<img class="scoreboard"><input class="scoreboard"/>' + render(ROWS)
    rows, _ = H.parse_page(1, page)
    assert [r["texts"][0] for r in rows] == ["1", "2", "3"]


def test_short_row_knows_its_tables_columns(spark):
    """Age has a column but no cell in this row, so the valid Birth Date beside it doesn't count."""
    page = ('<table class="tablesaw"><tr><th>Player</th><th>Birth Date</th><th>Age</th></tr>'
            '<tr><td><a href="/player/a/Summary/5">A</a></td><td>Mar 5, 1990</td></tr></table>')
    pages = pages_df(spark, [(1, "https://h.example/nba/players/2020", page)])
    rows = CR.roster_rows(H.table_rows(pages), pages)
    assert rows.select("player_id", PL.resolved_birth_date(2021)).collect() == [(5, None)]
    assert rows.first()["fields"] == {"Player": "A", "Birth Date": "Mar 5, 1990"}
    assert CR.cells_of(H.table_rows(pages)).count() == 2


def test_odd_characters_survive_the_way_out_of_python(spark):
    """Made-up cells with quotes, control characters, emoji, and an empty class and cell."""
    cells = ['say "a\\b"', "x\x01\x7fy", "\U0001F600 \u2028é", ""]
    page = f"<table class=''><tr>{''.join(f'<td>{htmllib.escape(c)}</td>' for c in cells)}<td><a>no target</a></td></tr></table>"
    row = H.table_rows(spark.createDataFrame([(None, page), (1, None)], "page_id long, html string")).collect()
    assert [(r.page_id, r.table_class, r.texts) for r in row] == [(None, "", [*cells, "no target"])]
    assert row[0].links[4][0].href is None and row[0].links[0] == []


def test_records_of_a_long_page_are_not_held_as_objects(spark):
    """A page of 30,000 made-up players, in two tables with headers of their own."""
    rows = "".join(f"<tr><td><a href='/player/{i}'>P{i}</a></td><td>{i}</td></tr>" for i in range(15_000))
    page = "".join(f"<table><thead><tr><th>{name}</th></tr></thead>{rows}</table>" for name in ("A", "B"))
    tracemalloc.start()
    texts = H.record_texts(1, page, "rows", ("row_no", "texts", "links"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * len(page) and sum(map(len, texts)) < 2 * len(page)
    got = H.table_rows(spark.createDataFrame([(1, page)], "page_id long, html string"))
    got = {(r.table_no, r.row_no): r for r in got.collect()}
    assert len(got) == 30_000
    assert got[1, 14_999].headers == ["B", None] and got[0, 201].texts == ["P201", "201"]
    assert got[0, 0].headers == ["A", None] and got[1, 7].links[0][0].href == "/player/7"
