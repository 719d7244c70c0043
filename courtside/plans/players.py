"""Jobs that turn roster pages into player rows and repair the player table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model
from courtside.functions import scalars as S
from courtside.operators import cleaning as CL
from courtside.plans.pages import DEFAULT_YEAR, Crawl
from courtside.plans.store import Store, output_folder
from courtside.sources import crawl as CR
from courtside.sources import sinks
from courtside.session import materialize


def _field(name: str) -> Column:
    """A roster field with the ``-`` placeholder as NULL."""
    v = F.element_at(F.col("fields"), F.lit(name))
    return F.when(F.trim(v) == "-", F.lit(None).cast("string")).otherwise(v)


def _has(name: str) -> Column:
    """The row's table has the column, though the row may be too short for it."""
    return F.coalesce(F.array_contains("headers", F.lit(name)), F.lit(False))


def draft_birth_date() -> Column:
    """Birth date from NBA Draft Status when the table has it, else Draft Status."""
    status = F.when(_has("NBA Draft Status"), _field("NBA Draft Status")).otherwise(
        _field("Draft Status"))
    return S.birth_from_draft(status)


def resolved_birth_date(year: int) -> Column:
    """Birth date chosen by which columns the table has: Age, then a draft
    status column, then Birth Date.  The column's existence decides, not its
    value, so an Age of ``-`` gives NULL even beside a valid Birth Date."""
    return (F.when(_has("Age"), S.birth_from_age(_field("Age"), year))
             .when(_has("NBA Draft Status") | _has("Draft Status"), draft_birth_date())
             .otherwise(S.parse_birth_date(_field("Birth Date"))))


_ROW_KEY = ["page_id", "table_no", "row_no", "player_id"]


def height_inches(spark: SparkSession, root: str) -> DataFrame:
    """Height in inches of every roster row."""
    return roster_rows(spark, root).select(*_ROW_KEY, S.height_inches(_field("HT")).alias("height"))


def parse_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth Date text of every roster row as a date."""
    return roster_rows(spark, root).select(
        *_ROW_KEY, S.parse_birth_date(_field("Birth Date")).alias("birth_date"))


def birth_from_draft(spark: SparkSession, root: str) -> DataFrame:
    """Birth date estimated from the draft status of every roster row."""
    return roster_rows(spark, root).select(*_ROW_KEY, draft_birth_date().alias("birth_date"))


def birth_from_age(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Birth date estimated from the Age column and the run's year."""
    return roster_rows(spark, root).select(
        *_ROW_KEY, S.birth_from_age(_field("Age"), year).alias("birth_date"))


def resolve_birth_date(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Birth date of every roster row, chosen by the table's columns."""
    return roster_rows(spark, root).select(*_ROW_KEY,
                                           resolved_birth_date(year).alias("birth_date"))


def roster_rows(spark: SparkSession, root: str) -> DataFrame:
    c = Crawl(spark, root)
    return CR.roster_rows(c.rows, c.urls)


def conform_players(rows: DataFrame, year: int) -> DataFrame:
    """Roster rows in the player table's columns (``national_team`` NULL)."""
    return rows.select(
        *[c for c in ("source_rank", "page_id", "table_no", "row_no") if c in rows.columns],
        "player_id",
        _field("Player").alias("name"),
        _field("Pos").alias("pos"),
        S.height_inches(_field("HT")).alias("height"),
        F.trim(_field("WT")).try_cast("double").alias("weight"),
        _field("Birth City").alias("birth_city"),
        resolved_birth_date(year).alias("birth_date"),
        "nationality", "nationality2",
        F.lit(None).cast("string").alias("national_team"),
        "college")


def modal_nationality(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent nationality of every national-tournament roster table."""
    c = Crawl(spark, root)
    national = c.urls.where(F.regexp_extract("url", r"^[a-z]+://[^/]*/([^/]*)", 1) == "national")
    rows = CR.roster_rows(c.rows, national)
    return CL.modal_nationality(rows)


class RunRosters:
    """The run's roster pages ranked by the source manifest, with raw rows."""

    def __init__(self, spark: SparkSession, root: str, year: int = DEFAULT_YEAR):
        self.store = Store(spark, root)
        c = Crawl(spark, root, reuse=True)
        manifest = CR.source_manifest(
            CR.extract_options(self.store.crawl, navigation_only=True), year
        ).transform(materialize)
        ranks = manifest.select("source_rank", "kind", F.col("roster_url").alias("url"))
        self.pages = c.urls.join(ranks, "url").select("page_id", "url", "source_rank", "kind")
        self.rows = (CR.roster_rows(c.rows, c.urls)
                     .join(self.pages.select("page_id", "source_rank", "kind"), "page_id")
                     .transform(materialize))
        self.year = year
        national = self.rows.where(F.col("kind") == "national")
        self.labels = (CL.modal_nationality(national)
                       .join(self.pages.select("page_id", "source_rank"), "page_id"))

    def incoming(self, claims: DataFrame) -> DataFrame:
        """Conformed incoming rows with the label of each table that tags its players."""
        tags = claims.where("tags" if "tags" in claims.columns else "claimed").select("page_id", "table_no",
                                              F.col("label").alias("_tag"))
        rows = conform_players(self.rows, self.year).join(tags, ["page_id", "table_no"], "left")
        return rows.withColumn("national_team", F.col("_tag")).drop("_tag")


def claim_national_team(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Single-pass claims of the run's national roster tables."""
    run = RunRosters(spark, root, year)
    return CL.claim_national_team(run.labels, run.store.players)


def _load(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Order-aware load: repairs applied row by row to incoming rows (a row
    removed by the tag check frees its id), stored rows repaired, then the
    first incoming row of each new id is added."""
    repaired_in = (incoming.transform(CL.drop_mismatched_players)
                           .transform(CL.merge_territory))
    repaired_store = stored.transform(CL.drop_mismatched_players).transform(CL.merge_territory)
    return CL.insert_if_absent(repaired_store, repaired_in).transform(CL.recode_positions)


def resolve_claims(run: RunRosters) -> DataFrame:
    """Repeat claims until none change.

    A claim only counts when at least one of the table's players still holds
    the tag after loading and repairs; otherwise the next table with that
    label may claim it.  The failed table still tags its players (column
    ``tags``), so that those who match neither nationality are removed.  Each round is a DataFrame job over the run's rows;
    the claims table (one row per national table) is materialised between
    rounds so the lineage stays one round deep.
    """
    stored = run.store.players
    held = stored.where(F.col("national_team").isNotNull()).select(
        F.col("national_team").alias("label")).distinct()
    candidates = run.labels.join(held, "label", "left_anti")
    blocked = void = run.labels.select("page_id", "table_no").limit(0)
    claims = CL.claim_national_team(run.labels, stored).transform(materialize)
    while True:  # every round but the last blocks one more table at least
        loaded = _load(stored, run.incoming(claims))
        kept_tags = (loaded.join(run.rows.select("player_id").distinct(), "player_id")
                     .select("player_id", "national_team"))
        tagged_rows = (run.incoming(claims).where(F.col("national_team").isNotNull())
                       .select("page_id", "table_no", "player_id", "national_team"))
        survivors = (tagged_rows.join(kept_tags, ["player_id", "national_team"], "left_semi")
                     .select("page_id", "table_no").distinct())
        lost = (claims.where("claimed").select("page_id", "table_no")
                .join(survivors, ["page_id", "table_no"], "left_anti"))
        void = void.unionByName(lost).distinct().transform(materialize)
        failed = void.unionByName(_held_by_earlier_tables(run, claims, stored))
        blocked_next = blocked.unionByName(failed).distinct().transform(materialize)
        if blocked_next.count() == blocked.count():
            break
        blocked = blocked_next
        open_labels = candidates.join(blocked, ["page_id", "table_no"], "left_anti")
        first = open_labels.groupBy("label").agg(
            F.min(F.struct("source_rank", "table_no", "page_id")).alias("f"))
        winners = first.select("label", F.col("f.page_id").alias("page_id"),
                               F.col("f.table_no").alias("table_no"),
                               F.lit(True).alias("_won"))
        claims = (run.labels.join(winners, ["label", "page_id", "table_no"], "left")
                  .join(void.withColumn("_void", F.lit(True)), ["page_id", "table_no"], "left")
                  .select("page_id", "table_no", "label",
                          F.coalesce("_won", F.lit(False)).alias("claimed"),
                          F.coalesce("_won", "_void", F.lit(False)).alias("tags"))
                  .transform(materialize))
    return claims


def _held_by_earlier_tables(run: "RunRosters", claims: DataFrame,
                            stored: DataFrame) -> DataFrame:
    """Claimed tables whose label a player loaded from an earlier table already
    holds after repairs (for instance a dual national re-tagged to the
    territory).  Each new id's origin is its first incoming row."""
    rows = run.incoming(claims).transform(CL.drop_mismatched_players).transform(
        CL.merge_territory)
    origin = (rows.where(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.min_by(F.struct("source_rank", "table_no", "page_id", "national_team"),
                            F.struct("source_rank", "table_no", "row_no")).alias("o"))
              .join(stored.select("player_id"), "player_id", "left_anti")
              .select("o.*")
              .where(F.col("national_team").isNotNull())
              .select(F.col("national_team").alias("label"),
                      F.col("source_rank").alias("_o_rank"), F.col("table_no").alias("_o_table"),
                      F.col("page_id").alias("_o_page")))
    claimed = (claims.where("claimed").select("page_id", "table_no", "label")
               .join(run.labels.select("page_id", "table_no", "source_rank"),
                     ["page_id", "table_no"]))
    earlier = ((F.col("_o_rank") < F.col("source_rank"))
               | ((F.col("_o_rank") == F.col("source_rank"))
                  & (F.col("_o_table") < F.col("table_no"))))
    return (claimed.join(origin, "label").where(earlier)
                   .select("page_id", "table_no").distinct())


def resolve_national_claims(spark: SparkSession, root: str,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Claims of the run's national tables after repeating until stable."""
    return resolve_claims(RunRosters(spark, root, year)).select("page_id", "table_no", "label", "claimed")


def insert_if_absent_players(spark: SparkSession, root: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored players plus the first incoming row of every new id."""
    run = RunRosters(spark, root, year)
    claims = CL.claim_national_team(run.labels, run.store.players)
    return CL.insert_if_absent(run.store.players, run.incoming(claims))


def ingest_player_rosters(spark: SparkSession, root: str, out: str | None = None,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the run's roster pages into the player table and write it.

    Claims are resolved until stable, incoming rows are repaired and loaded
    first-row-wins behind the stored rows, and positions are recoded.  The
    result is written as ``{out}/players.parquet`` (never over its input)
    and returned as written.
    """
    run = RunRosters(spark, root, year)
    claims = resolve_claims(run)
    loaded = _load(run.store.players, run.incoming(claims)).select(*model.PLAYER_COLS)
    dest = output_folder(spark, root, out)
    return sinks.replace_table(loaded, dest, "players")


def drop_mismatched_players(spark: SparkSession, root: str) -> DataFrame:
    """Stored players without tags that match neither nationality."""
    return CL.drop_mismatched_players(Store(spark, root).players)


def merge_territory(spark: SparkSession, root: str) -> DataFrame:
    """Stored players with the territory merge applied."""
    return CL.merge_territory(Store(spark, root).players)


def recode_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stored players with hyphenated positions recoded."""
    return CL.recode_positions(Store(spark, root).players)


def repair_players(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the stored players and write the result to a new table."""
    dest = output_folder(spark, root, out)
    return sinks.replace_table(CL.repair_players(Store(spark, root).players), dest,
                               "players_repaired")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables.

_PLAYER_COLS_SQL = ", ".join(model.PLAYER_COLS)

DROP_MISMATCHED_PLAYERS_SQL = f"""
SELECT {_PLAYER_COLS_SQL} FROM players
WHERE NOT (national_team IS NOT NULL AND nationality IS NOT NULL AND nationality2 IS NOT NULL
           AND national_team <> nationality AND national_team <> nationality2)"""

_MERGE_SQL = """
merged AS (
  SELECT * REPLACE (
    CASE WHEN (nationality = '{t}' AND nationality2 = '{p}')
           OR (nationality = '{p}' AND nationality2 = '{t}') THEN '{t}' ELSE nationality END
      AS nationality,
    CASE WHEN (nationality = '{t}' AND nationality2 = '{p}')
           OR (nationality = '{p}' AND nationality2 = '{t}') THEN NULL ELSE nationality2 END
      AS nationality2)
  FROM src),
retagged AS (
  SELECT * REPLACE (
    CASE WHEN nationality = '{t}' AND nationality2 IS NULL AND national_team IS NOT NULL
         THEN '{t}' ELSE national_team END AS national_team)
  FROM merged)""".format(t=model.TERRITORY, p=model.PARENT_NATION)

MERGE_TERRITORY_SQL = (f"WITH src AS (SELECT * FROM players),{_MERGE_SQL}\n"
                       f"SELECT {_PLAYER_COLS_SQL} FROM retagged")

_RECODE_SQL = ("CASE " + " ".join(f"WHEN pos = '{a}' THEN '{b}'"
                                  for a, b in model.POSITION_RECODES.items())
               + " ELSE pos END")

RECODE_POSITIONS_SQL = (f"SELECT * REPLACE ({_RECODE_SQL} AS pos) FROM players")

REPAIR_PLAYERS_SQL = (f"WITH src AS ({DROP_MISMATCHED_PLAYERS_SQL}),{_MERGE_SQL}\n"
                      f"SELECT * REPLACE ({_RECODE_SQL} AS pos) FROM retagged")
