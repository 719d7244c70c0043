"""Jobs that build and write the league file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import scalars as S
from courtside.operators import export as EX
from courtside.operators import selection as SE
from courtside import model
from courtside.plans import ratings
from courtside.plans.rosters import NATIONAL_ROSTERS_SQL
from courtside.plans.store import Store, output_folder
from courtside.sources import sinks
from courtside.session import materialize

DEFAULT_YEAR = 2021


def load_national_teams(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the team dimension (first sheet row per name) and return it."""
    dest = output_folder(spark, root, out)
    return sinks.replace_table(Store(spark, root).teams, dest, "team")


def load_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the position dimension (first sheet row per code) and return it."""
    dest = output_folder(spark, root, out)
    return sinks.replace_table(Store(spark, root).positions, dest, "position")


def flag_urls(spark: SparkSession, root: str) -> DataFrame:
    """Image URL of every team."""
    return Store(spark, root).teams.select("name", S.flag_url("iso2").alias("img_url"))


def birth_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exported birth location of every player."""
    return Store(spark, root).players.select(
        "player_id", S.birth_location("birth_city", "nationality").alias("loc"))


def colleges_or_blank(spark: SparkSession, root: str) -> DataFrame:
    """Exported college of every player."""
    return Store(spark, root).players.select(
        "player_id", S.college_or_blank("college").alias("college"))


class Selection:
    """Adjusted ratings and rosters computed once for the export records."""

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None):
        s = Store(spark, root)
        self.store = s
        self.adjusted = ratings.adjusted_ratings(spark, root, raw).transform(materialize)
        cands = SE.squad_candidates(self.adjusted, s.players)
        self.rosters = SE.select_rosters(cands).transform(materialize)
        self.active = EX.active_teams(s.teams, self.rosters)
        self.tids = EX.assign_team_ids(self.active)

    def players(self) -> DataFrame:
        """The selected players as the league file needs them, stored once."""
        return EX.selected_players(self.rosters, self.store.players, self.adjusted,
                                   self.tids).transform(materialize)

    def write(self, dest: str, year: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Write the league document and the players left out of it.

        Returns the document's header row, its teams and its players.
        """
        selected = self.players()
        sinks.replace_table(EX.rejected_players(selected), dest, "rejected_players")
        teams = EX.team_records(self.active, self.tids).transform(materialize)
        players = EX.player_records(selected)
        header = EX.league_header(teams, players, year)
        path = f"{dest}/{header.first()['file_name']}"
        sinks.write_text_document(EX.league_document(teams, players, year), path)
        return header, teams, players


def active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams with a selected roster."""
    return Selection(spark, root).active


def assign_team_ids(spark: SparkSession, root: str) -> DataFrame:
    """Team ids of the active teams."""
    return Selection(spark, root).tids


def team_records(spark: SparkSession, root: str) -> DataFrame:
    """Team records of the league file."""
    sel = Selection(spark, root)
    return EX.team_records(sel.active, sel.tids)


def clamp_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rounded and clamped ratings of every selected player."""
    sel = Selection(spark, root)
    chosen = sel.adjusted.join(sel.rosters.select("player_id"), "player_id", "left_semi")
    return EX.clamp_ratings_long(chosen)


def player_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export records of the selected players that the league file can hold.

    The others (squad without a team, a NULL rating, no birth date) are
    written to ``{out}/rejected_players.parquet`` with every reason.
    """
    selected = Selection(spark, root).players()
    sinks.replace_table(EX.rejected_players(selected), output_folder(spark, root, out),
                        "rejected_players")
    return EX.player_records(selected).drop("squad", "squad_rank")


def league_document(spark: SparkSession, root: str, out: str | None = None,
                    year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the league document and return its one-row header."""
    header, _, _ = Selection(spark, root).write(output_folder(spark, root, out), year)
    return header


def unexportable_players(spark: SparkSession, root: str) -> DataFrame:
    """Selected players the league file cannot hold, with every reason.

    The audit a data team runs before exporting: squads that are not teams,
    NULL ratings and missing birth dates among the selected players.
    """
    return EX.rejected_players(Selection(spark, root).players())


def export_league_file(spark: SparkSession, root: str, out: str | None = None,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the league JSON document and return how many players each team has in it.

    The document lands in ``{out}/{year-1}-{yy}.json/`` as a single text part.
    Selected players the file cannot hold are written to
    ``{out}/rejected_players.parquet`` with every reason.  A team that this
    brings below the minimum roster stays in the document and is reported.
    """
    _, teams, players = Selection(spark, root).write(output_folder(spark, root, out), year)
    return EX.team_sizes(teams, players)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables.

LOAD_NATIONAL_TEAMS_SQL = """
SELECT name, iso3, iso2, rank
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY sheet_row) AS rn
      FROM national_teams)
WHERE rn = 1"""

LOAD_POSITIONS_SQL = """
SELECT pos, pos_value
FROM (SELECT *, row_number() OVER (PARTITION BY pos ORDER BY sheet_row) AS rn
      FROM position_values)
WHERE rn = 1"""

FLAG_URLS_SQL = f"""
SELECT name, '{model.FLAG_PREFIX}' || iso2 || '{model.FLAG_SUFFIX}' AS img_url
FROM ({LOAD_NATIONAL_TEAMS_SQL})"""

BIRTH_LOCATIONS_SQL = """
SELECT player_id, CASE WHEN birth_city IS NOT NULL AND nationality IS NOT NULL
                       THEN birth_city || ', ' || nationality
                       ELSE COALESCE(birth_city, nationality) END AS loc
FROM players"""

COLLEGES_OR_BLANK_SQL = "SELECT player_id, COALESCE(college, '') AS college FROM players"

_TEAMS_SQL = NATIONAL_ROSTERS_SQL.replace(
    "\nSELECT squad, squad_rank, player_id, ovr FROM ranked "
    "WHERE squad_rank <= 12 AND squad_size >= 8", "") + f""",
rosters AS (SELECT squad, squad_rank, player_id, ovr FROM ranked
            WHERE squad_rank <= 12 AND squad_size >= 8),
teams AS ({LOAD_NATIONAL_TEAMS_SQL}),
active AS (SELECT * FROM teams WHERE name IN (SELECT squad FROM rosters
                                              WHERE squad IS NOT NULL)),
tids AS (SELECT name, CAST(row_number() OVER (ORDER BY rank ASC NULLS FIRST, name) - 1
                           AS INTEGER) AS tid FROM active)"""

ACTIVE_TEAMS_SQL = _TEAMS_SQL + "\nSELECT name, iso3, iso2, rank FROM active"
ASSIGN_TEAM_IDS_SQL = _TEAMS_SQL + "\nSELECT name, tid FROM tids"
TEAM_RECORDS_SQL = _TEAMS_SQL + f"""
SELECT t.tid, 0 AS cid, 0 AS did, a.iso3 AS region, a.name, a.iso3 AS abbrev,
       '{model.FLAG_PREFIX}' || a.iso2 || '{model.FLAG_SUFFIX}' AS img_url, 10 AS pop
FROM tids t JOIN active a ON a.name = t.name"""
CLAMP_RATINGS_SQL = _TEAMS_SQL + f"""
SELECT player_id, rating,
       CAST(CASE WHEN value IS NOT NULL THEN least(greatest(round_even(value, 0), 0), 100) END
            AS INTEGER) AS value
FROM (SELECT * FROM adjusted WHERE player_id IN (SELECT player_id FROM rosters))
UNPIVOT INCLUDE NULLS (value FOR rating IN ({", ".join(f"r_{r} AS {r}" for r in model.RATINGS)}))"""

CHECK_UNKNOWN_TEAMS_SQL = _TEAMS_SQL + """
SELECT player_id, squad FROM rosters r
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.name = r.squad)"""

PLAYER_RECORDS_SQL = _TEAMS_SQL + f"""
SELECT p.player_id, t.tid, p.name, p.pos, p.height AS hgt,
       CAST(round_even(COALESCE(p.weight, CAST(2.7 AS DOUBLE) * p.height), 0) AS BIGINT) AS weight,
       CAST(year(p.birth_date) AS INTEGER) AS born_year,
       CASE WHEN p.birth_city IS NOT NULL AND p.nationality IS NOT NULL
            THEN p.birth_city || ', ' || p.nationality
            ELSE COALESCE(p.birth_city, p.nationality) END AS born_loc,
       COALESCE(p.college, '') AS college,
       {{{", ".join(f"'{r}': CAST(least(greatest(round_even(a.r_{r}, 0), 0), 100) AS INTEGER)" for r in model.RATINGS)}}} AS ratings
FROM rosters r JOIN tids t ON t.name = r.squad
JOIN players p ON p.player_id = r.player_id
JOIN adjusted a ON a.player_id = r.player_id
WHERE p.birth_date IS NOT NULL AND {" AND ".join(f"a.r_{r} IS NOT NULL" for r in model.RATINGS)}"""
