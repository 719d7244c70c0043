"""Operators over the stored crawl: fetch selection, URL tagging, navigation,
roster and statistics rows.

Only ``html.table_rows`` and ``html.options`` run Python; everything else is
DataFrame work on their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import model
from courtside.functions import scalars as S
from courtside.operators.ranking import sequence_number
from courtside.sources import html as H

_FAMILY_RE = "/(" + "|".join(model.FAMILIES) + ")/"
# {base}/{Family}/All[/All]/player/All/asc/{page}
_STATS_URL_RE = r"^(.*)/(" + "|".join(model.FAMILIES) + r")/All(/All)?/player/All/asc/([^/]*)$"


def _path(url: Column) -> Column:
    """URL path (``/a/b``) without scheme, host, query or fragment."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/[^?#]*)?", 1)


def _segment(url: Column, n: int) -> Column:
    """``n``-th path segment (1-based), NULL when absent."""
    return F.get(F.split(_path(url), "/"), n)


def complete_html(html: Column) -> Column:
    """The page ends in ``</html>`` after trailing white space (case-insensitive)."""
    tail = F.lower(F.right(F.rtrim(html, F.lit(" \t\n\r\f")), F.lit(7)))
    return F.coalesce(tail == "</html>", F.lit(False))


def usable_fetch(require_complete: bool) -> Column:
    """The fetch succeeded and has html, which ends in ``</html>`` when ``require_complete``."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return ok & complete_html(F.col("html")) if require_complete else ok


def latest_fetches(crawl: DataFrame, require_complete: bool = True) -> DataFrame:
    """One usable fetch per URL: status 200 with html (ending in ``</html>`` when
    ``require_complete``), the latest ``fetched_at``, then the highest page id.

    Only ``url, fetched_at, page_id`` and a flag derived from ``html`` are
    aggregated; a ``max_by`` per URL is a partial aggregation, so a URL
    fetched many times never gathers in one task.
    """
    usable = crawl.where(usable_fetch(require_complete)).select("url", "fetched_at", "page_id")
    return (usable.groupBy("url")
            .agg(F.max_by(F.struct("page_id", "fetched_at"),
                          F.struct("fetched_at", "page_id")).alias("w"))
            .select("url", F.col("w.page_id").alias("page_id"),
                    F.col("w.fetched_at").alias("fetched_at")))


def current_rows(crawl: DataFrame, require_complete: bool = False,
                 sources: DataFrame | None = None) -> DataFrame:
    """Table rows of the chosen fetch of each URL.

    Usable fetches are parsed where they are read, and the few superseded ones
    are dropped from the parsed rows, so that no HTML is shuffled.  With
    ``sources`` (a stored, small table with the ``base`` of statistics URLs, or
    with whole ``url``s) only their pages are parsed.
    """
    usable = H.spread(crawl).where(usable_fetch(require_complete))
    if sources is not None:
        key = "base" if "base" in sources.columns else "url"
        usable = usable.withColumn("base", stats_page_key(F.col("url"))[0]).join(
            sources.select(key), key, "left_semi")
    chosen = latest_fetches(crawl, require_complete).select("page_id")
    return H.table_rows(usable).join(chosen, "page_id", "left_semi")


def tag_competition(pages: DataFrame) -> DataFrame:
    """Source kind, competition and season of every statistics or roster URL.

    Kinds other than nba, dleague, national and international are rejected.
    """
    url = F.col("url")
    kind = _segment(url, 1)
    stats = F.regexp_extract(url, _STATS_URL_RE, 1)
    season_text = F.when(stats != "", F.substring_index(stats, "/", -1)).otherwise(
        F.substring_index(_path(url), "/", -1))
    competition = (F.when(kind == "nba", F.lit("NBA"))
                   .when(kind == "dleague", F.lit("DLeague"))
                   .otherwise(_segment(url, 4)))
    return (pages.where(kind.isin("nba", "dleague", "national", "international")
                        & _segment(url, 2).isNotNull())
                 .select("page_id", kind.alias("kind"), competition.alias("competition"),
                         season_text.try_cast("int").alias("season")))


def stats_page_key(url: Column) -> tuple[Column, Column, Column]:
    """``(base url, family, page number)`` of a statistics page URL."""
    base = F.regexp_extract(url, _STATS_URL_RE, 1)
    family = F.regexp_extract(url, _STATS_URL_RE, 2)
    page = F.regexp_extract(url, _STATS_URL_RE, 4).try_cast("int")
    return F.nullif(base, F.lit("")), F.nullif(family, F.lit("")), page


def extract_options(crawl: DataFrame, labels: tuple[str, ...] = H.NAV_LABELS,
                    navigation_only: bool = False) -> DataFrame:
    """Drop-down options after each wanted label on the current pages.

    With ``navigation_only`` statistics pages, which never carry the run's
    navigation, are not parsed.
    """
    # A page without a label element has no options; the test runs in the
    # JVM so such pages never cross into Python.
    pages = H.spread(crawl).where(usable_fetch(False) & F.col("html").rlike("(?i)<label"))
    if navigation_only:
        pages = pages.where(~stats_page(F.col("url")))
    opts = H.options(pages, labels)
    return (opts.join(latest_fetches(crawl, require_complete=False), "page_id")
                .select("page_id", "url", "label", "option_no", "text", "value"))


def extract_tables(crawl: DataFrame) -> DataFrame:
    """Every body cell of every table on the current pages, scoreboards skipped."""
    return cells_of(current_rows(crawl))


def cells_of(rows: DataFrame) -> DataFrame:
    """Explode table-row records into one row per cell (no shuffle)."""
    z = rows.select("page_id", "table_no", "table_class", "row_no",
                    F.posexplode(F.arrays_zip(
                        F.slice("headers", 1, F.size("texts")).alias("header"), F.col("texts").alias("text"),
                        F.col("links").alias("links"))).alias("col_no", "c"))
    return z.select("page_id", "table_no", "table_class", "row_no",
                    F.col("col_no").cast("int").alias("col_no"),
                    F.col("c.header").alias("header"), F.col("c.text").alias("text"),
                    F.col("c.links").alias("links"))


def _first_link(links: Column, needle: str, nth: int = 0) -> Column:
    """The ``nth`` link (0-based) of a row whose href contains ``needle``."""
    flat = F.flatten(links)
    hits = F.filter(flat, lambda l: F.coalesce(l["href"].contains(needle), F.lit(False)))
    return F.get(hits, nth)


def fields_map(headers: Column, texts: Column, first_col: int = 0) -> Column:
    """``header → text`` map of a row from column ``first_col`` on.

    Cells without a header are dropped; of repeated headers the first is kept,
    so the map is valid under any map-key policy.
    """
    entries = F.transform(texts, lambda v, i: F.struct(F.get(headers, i).alias("k"),
                                                        v.alias("v"), i.alias("i")))
    named = F.filter(entries, lambda e: e["k"].isNotNull() & (e["i"] >= first_col))
    keys = F.transform(named, lambda e: e["k"])
    first = F.filter(named, lambda e, j: F.array_position(keys, e["k"]) == j + 1)
    return F.map_from_entries(F.transform(
        first, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def roster_page(url: Column) -> Column:
    """Roster pages: the path contains ``/players/`` or ends in ``/rosters``."""
    p = _path(url)
    return p.contains("/players/") | p.endswith("/rosters")


def stats_page(url: Column) -> Column:
    return F.rlike(url, F.lit(_FAMILY_RE))


def roster_rows(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """One raw player row per body row of the tablesaw tables on roster pages.

    ``rows`` are table-row records; ``pages`` gives ``page_id, url``.  Rows
    without a player link are rejected.  ``headers`` are those of the whole
    table, ``fields`` those that the row has a cell for.
    """
    rp = pages.where(roster_page(F.col("url"))).select("page_id")
    r = rows.join(rp, "page_id", "left_semi").where(
        F.array_contains(F.split(F.coalesce("table_class", F.lit("")), r"\s+"), "tablesaw"))
    player = _first_link(F.col("links"), "/player/")
    return (r.select(
        "page_id", "table_no", "row_no",
        S.id_from_href(player["href"]).alias("player_id"),
        _first_link(F.col("links"), "/ncaa")["text"].alias("college"),
        _first_link(F.col("links"), "/nationality/", 0)["text"].alias("nationality"),
        _first_link(F.col("links"), "/nationality/", 1)["text"].alias("nationality2"),
        fields_map(F.col("headers"), F.col("texts")).alias("fields"), "headers")
        .where(F.col("player_id").isNotNull()))


def stat_rows(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Stat rows of the main table (table 0) of every statistics page.

    ``stat_id`` is the first cell, ``player_id`` the last segment of the
    second cell's first link; other cells become ``fields``.  Rows with an
    unparsable id are rejected.
    """
    sp = pages.where(stats_page(F.col("url")))
    _, family, page = stats_page_key(F.col("url"))
    sp = sp.select("page_id", F.coalesce(family, F.regexp_extract(
        F.col("url"), _FAMILY_RE, 1)).alias("family"),
        F.substring_index(F.col("url"), "/", -1).try_cast("int").alias("page"))
    r = rows.where(F.col("table_no") == 0).join(sp, "page_id")
    out = r.select(
        "page_id", "family", "page", "row_no",
        F.trim(F.get(F.col("texts"), 0)).try_cast("long").alias("stat_id"),
        S.id_from_href(F.get(F.get(F.col("links"), 1), 0)["href"]).alias("player_id"),
        fields_map(F.col("headers"), F.col("texts"), 2).alias("fields"))
    return out.where(F.col("stat_id").isNotNull() & F.col("player_id").isNotNull())


def player_ids_from_links(rows: DataFrame) -> DataFrame:
    """Distinct ``(page_id, href, player_id)`` of every player link."""
    links = rows.select("page_id", F.explode(F.flatten("links")).alias("l"))
    return (links.where(F.col("l.href").contains("/player/"))
                 .select("page_id", F.col("l.href").alias("href"),
                         S.id_from_href(F.col("l.href")).alias("player_id"))
                 .distinct())


def replace_placeholder(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """``-`` becomes ``'0'`` on statistics pages and NULL on roster pages."""
    kinds = pages.select("page_id", stats_page(F.col("url")).alias("_stats"),
                         roster_page(F.col("url")).alias("_roster"))
    c = cells.join(kinds, "page_id").where(F.col("_stats") | F.col("_roster"))
    dash = F.trim(F.col("text")) == "-"
    value = (F.when(dash & F.col("_stats"), F.lit("0"))
             .when(dash, F.lit(None).cast("string"))
             .otherwise(F.col("text")))
    return c.select("page_id", "table_no", "row_no", "col_no", value.alias("value"))


# -- navigation -------------------------------------------------------------

WORLD_EVENTS = ("World-Cup", "Olympic-Games")


def latest_edition(options: DataFrame, year: int, events: tuple[str, ...] = WORLD_EVENTS,
                   preferred: str = "Olympic-Games") -> DataFrame:
    """The most recent world event before ``year``: one row ``event, year, roster_path``.

    Per event the largest ``Year:`` option below ``year``; the later event
    wins, ``preferred`` on a tie.  A global ``max_by`` (partial aggregation).
    """
    event = F.coalesce(*[F.when(F.col("url").contains(f"/{e}/"), F.lit(e)) for e in events])
    y = F.trim(F.col("text")).try_cast("int")
    o = (options.where(F.col("label") == "Year:")
                .select(event.alias("event"), y.alias("year"), F.col("value").alias("roster_path"),
                        "page_id", "option_no")
                .where(F.col("event").isNotNull() & F.col("year").isNotNull()
                       & (F.col("year") < year)))
    rank = F.struct(F.col("year"), (F.col("event") == preferred).alias("pref"),
                    (-F.col("page_id")).alias("p"), (-F.col("option_no")).alias("o"))
    best = o.agg(F.max_by(F.struct("event", "year", "roster_path"), rank).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.event", "b.year", "b.roster_path")


def source_manifest(options: DataFrame, year: int, host: str = model.SITE_HOST) -> DataFrame:
    """Roster and statistics sources of a run, in priority order.

    1: the latest world event; 2-3: NBA at year-2, year-1; 4-5: DLeague
    likewise; then every ``League:`` option in (page, option) order at
    year-1.  League ranks are numbered with the distributed sequence helper.
    """
    spark = options.sparkSession
    ed = latest_edition(options, year)
    first = ed.select(
        F.lit(1).alias("source_rank"), F.lit("national").alias("kind"),
        F.concat(F.lit(host), "roster_path").alias("roster_url"),
        F.concat(F.lit(host), F.regexp_replace("roster_path", "rosters$", "stats"),
                 F.lit("/"), F.col("year").cast("string")).alias("stats_url"))
    fixed = spark.createDataFrame(
        [(2, "nba", f"{host}/nba/players/{year - 2}", f"{host}/nba/stats/{year - 2}"),
         (3, "nba", f"{host}/nba/players/{year - 1}", f"{host}/nba/stats/{year - 1}"),
         (4, "dleague", f"{host}/dleague/players/{year - 2}", f"{host}/dleague/stats/{year - 2}"),
         (5, "dleague", f"{host}/dleague/players/{year - 1}", f"{host}/dleague/stats/{year - 1}")],
        "source_rank int, kind string, roster_url string, stats_url string")
    leagues = options.where(F.col("label") == "League:").select("page_id", "option_no", "value")
    leagues = sequence_number(leagues, [F.col("page_id"), F.col("option_no")], "_n")
    base = F.regexp_replace("value", "/[^/]*$", "")
    league_rows = leagues.select(
        (F.col("_n") + 5).cast("int").alias("source_rank"), F.lit("international").alias("kind"),
        F.concat(F.lit(host), "value", F.lit(f"/{year - 1}")).alias("roster_url"),
        F.concat(F.lit(host), F.regexp_replace(base, "/players$", "/stats"),
                 F.lit(f"/{year - 1}")).alias("stats_url"))
    return first.unionByName(fixed).unionByName(league_rows)


def cohort_of_stats_url(url: Column) -> tuple[Column, Column]:
    """``(competition, season)`` of a statistics base URL such as ``…/nba/stats/2019``."""
    kind = _segment(url, 1)
    competition = (F.when(kind == "nba", F.lit("NBA"))
                   .when(kind == "dleague", F.lit("DLeague"))
                   .when(kind.isin("national", "international"), _segment(url, 4)))
    season = F.substring_index(_path(url), "/", -1).try_cast("int")
    return competition, season
