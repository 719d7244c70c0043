"""Jobs over the stored crawl: fetch choice, URL tags, navigation, table cells,
roster and statistics rows, and the statistics page cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model
from courtside.sources import crawl as CR
from courtside.plans.store import Store
from courtside.session import materialize

DEFAULT_YEAR = 2021


class Crawl:
    """The current pages of a crawl and their parsed table rows, built once."""

    def __init__(self, spark: SparkSession, root: str, require_complete: bool = False,
                 reuse: bool = False):
        self.raw = Store(spark, root).crawl
        self.urls = CR.latest_fetches(self.raw, require_complete).select("page_id", "url")
        self.rows = CR.current_rows(self.raw, require_complete)
        if reuse:
            # Parsed once, read by several branches of the job.
            self.urls = self.urls.transform(materialize)
            self.rows = self.rows.transform(materialize)


def latest_fetches(spark: SparkSession, root: str) -> DataFrame:
    """One usable, complete fetch per URL."""
    return CR.latest_fetches(Store(spark, root).crawl, require_complete=True)


def tag_competition(spark: SparkSession, root: str) -> DataFrame:
    """Kind, competition and season of every crawl row with a known URL kind."""
    return CR.tag_competition(Store(spark, root).crawl.select("page_id", "url"))


def extract_options(spark: SparkSession, root: str) -> DataFrame:
    """Options after the Year:, Season: and League: labels of the current pages."""
    return CR.extract_options(Store(spark, root).crawl)


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every body cell of the current pages' tables."""
    return CR.cells_of(Crawl(spark, root).rows)


def roster_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw player rows of the roster pages."""
    c = Crawl(spark, root)
    return CR.roster_rows(c.rows, c.urls).drop("headers")


def stat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stat rows of the statistics pages' main tables."""
    c = Crawl(spark, root)
    return CR.stat_rows(c.rows, c.urls)


def player_ids_from_links(spark: SparkSession, root: str) -> DataFrame:
    """Player ids from every player link."""
    return CR.player_ids_from_links(Crawl(spark, root).rows)


def replace_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """Cell values with the dash placeholder replaced by page kind."""
    c = Crawl(spark, root)
    return CR.replace_placeholder(CR.cells_of(c.rows), c.urls)


def latest_edition(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The latest world event before ``year``."""
    return CR.latest_edition(CR.extract_options(Store(spark, root).crawl,
                                                navigation_only=True), year)


def source_manifest(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The run's sources in priority order."""
    return CR.source_manifest(CR.extract_options(Store(spark, root).crawl,
                                                 navigation_only=True), year)


def skip_loaded_cohorts(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Which statistics sources of the run already have stored per-36 lines."""
    s = Store(spark, root)
    manifest = CR.source_manifest(CR.extract_options(s.crawl, navigation_only=True), year)
    return loaded_flags(manifest, s.per36)


def loaded_flags(manifest: DataFrame, per36: DataFrame) -> DataFrame:
    """``source_rank, competition, season, loaded`` for the manifest's statistics sources.

    The stored cohorts are a distinct list (partial aggregation); only the
    per-36 table is checked.
    """
    comp, season = CR.cohort_of_stats_url(F.col("stats_url"))
    src = manifest.select("source_rank", comp.alias("competition"), season.alias("season"))
    stored = per36.select(*model.COHORT).distinct().withColumn("loaded", F.lit(True))
    return (src.join(stored, model.COHORT, "left")
               .select("source_rank", "competition", "season",
                       F.coalesce("loaded", F.lit(False)).alias("loaded")))


def stats_page_counts(lines: DataFrame, urls: DataFrame) -> DataFrame:
    """Per current statistics page: cohort, family, page and its number of stat rows."""
    base, family, page = CR.stats_page_key(F.col("url"))
    comp, season = CR.cohort_of_stats_url(base)
    pages = (urls.select("page_id", comp.alias("competition"), season.alias("season"),
                         family.alias("family"), page.alias("page"))
                 .where(F.col("family").isNotNull() & F.col("page").isNotNull()))
    counts = lines.groupBy("page_id").agg(F.count("row_no").alias("rows"))
    return (pages.join(counts, "page_id", "left")
                 .select("page_id", "competition", "season", "family", "page",
                         F.coalesce("rows", F.lit(0)).alias("rows")))


def cutoff_pages(counts: DataFrame, page_size: int = model.PAGE_SIZE) -> DataFrame:
    """Keep each cohort's pages up to its first short page (any family).

    Adds ``last_page`` (L).  Cohorts without a short page give nothing.
    """
    last = (counts.groupBy(*model.COHORT)
                  .agg(F.min(F.when(F.col("rows") < page_size, F.col("page"))).alias("last_page"))
                  .where(F.col("last_page").isNotNull()))
    return (counts.join(last, model.COHORT)
                  .where(F.col("page") <= F.col("last_page")))


def page_cutoff(spark: SparkSession, root: str, page_size: int = model.PAGE_SIZE) -> DataFrame:
    """Kept statistics pages of every cohort with their row counts."""
    c = Crawl(spark, root, reuse=True)
    kept = cutoff_pages(stats_page_counts(CR.stat_rows(c.rows, c.urls), c.urls), page_size)
    return kept.select("competition", "season", "family", "page",
                       F.col("rows").cast("bigint").alias("rows"))


def conform_stats(lines: DataFrame) -> DataFrame:
    """Cast stat-row ``fields`` to each family's stored measure columns.

    Dash placeholders become 0 and empty or uncastable text NULL.  Returns the
    key, ``player_id``, ``family`` and every measure of all three families
    (those of other families are NULL); ``conform_family`` selects one.
    """
    cols = {}
    for family, headers in model.FAMILY_HEADERS.items():
        schema = model.FAMILY_SCHEMAS[family]
        for name, header in headers.items():
            raw = F.trim(F.element_at(F.col("fields"), F.lit(header)))
            text = F.when(raw == "-", F.lit("0")).otherwise(raw)
            kind = schema[name].dataType.simpleString()
            cols[f"{family}.{name}"] = F.when(F.col("family") == family, text.try_cast(kind))
    return lines.select("family", *model.STAT_KEY, "player_id",
                        *[c.alias(n) for n, c in cols.items()])


def conform_family(conformed: DataFrame, family: str) -> DataFrame:
    """Rows of one family in its stored column order."""
    schema = model.FAMILY_SCHEMAS[family]
    measures = [f for f in schema.fieldNames() if f not in (*model.STAT_KEY, "player_id")]
    return (conformed.where(F.col("family") == family)
                     .select(*[F.col(c) for c in (*model.STAT_KEY, "player_id")],
                             *[F.col(f"`{family}.{m}`").alias(m) for m in measures]))


def first_line_per_key(lines: DataFrame) -> DataFrame:
    """One stat row per (family, key): the first by page and row."""
    packed = F.struct(*[F.col(c) for c in lines.columns])
    order = F.struct("page", "page_id", "row_no")
    return (lines.groupBy("family", *model.STAT_KEY)
                 .agg(F.min_by(packed, order).alias("_r")).select("_r.*"))


def cohort_stat_rows(rows: DataFrame, urls: DataFrame) -> DataFrame:
    """Stat rows with their cohort from the page URL."""
    base, _, _ = CR.stats_page_key(F.col("url"))
    comp, season = CR.cohort_of_stats_url(base)
    tags = urls.select("page_id", comp.alias("competition"), season.alias("season"))
    return CR.stat_rows(rows, urls).join(tags, "page_id")


def conform_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stat rows cast to their family's schema, with a count of NULL measures."""
    c = Crawl(spark, root)
    lines = first_line_per_key(cohort_stat_rows(c.rows, c.urls))
    conformed = conform_stats(lines)
    measure_cols = [c for c in conformed.columns if "." in c]
    nulls = sum((F.col(f"`{m}`").isNull() & (F.col("family") == m.split(".")[0])).cast("int")
                for m in measure_cols)
    return conformed.select("family", *model.STAT_KEY, "player_id",
                            nulls.cast("int").alias("null_measures"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables.

LATEST_FETCHES_SQL = """
SELECT url, page_id, fetched_at
FROM (SELECT url, page_id, fetched_at,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM crawl_pages
      WHERE http_status = 200 AND html IS NOT NULL
        AND lower(right(rtrim(html, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), 7))
            = '</html>')
WHERE rn = 1"""

TAG_COMPETITION_SQL = r"""
WITH p AS (
  SELECT page_id, url,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/[^?#]*)?', 1) AS path,
         regexp_extract(url, '^(.*)/(Per_36|Misc_Stats|Advanced_Stats)/All(/All)?/player/All/asc/([^/]*)$', 1)
           AS base
  FROM crawl_pages),
s AS (SELECT *, string_split(path, '/') AS parts FROM p)
SELECT page_id, parts[2] AS kind,
       CASE WHEN parts[2] = 'nba' THEN 'NBA'
            WHEN parts[2] = 'dleague' THEN 'DLeague'
            WHEN len(parts) >= 5 THEN parts[5] END AS competition,
       TRY_CAST(regexp_extract(CASE WHEN base <> '' THEN base ELSE path END, '[^/]*$')
                AS INTEGER) AS season
FROM s
WHERE len(parts) >= 3 AND parts[2] IN ('nba', 'dleague', 'national', 'international')"""
