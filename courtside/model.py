"""Names and fixed values of the rating model and the stored tables.

Column names are snake_case.  Rating columns carry the ``r_`` prefix so that
the rating ``drb`` (dribbling) never collides with the feature ``drb``
(defensive rebounds) under Spark's case-insensitive resolution.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 ratings in league-file order (export keys).
RATINGS = ["hgt", "stre", "spd", "jmp", "endu", "ins", "dnk", "ft", "fg", "tp",
           "oiq", "diq", "drb", "pss", "reb"]
RATING_COLS = ["r_" + r for r in RATINGS]
# Every rating except height is moved by the calibration line.
SKILL_RATINGS = [r for r in RATINGS if r != "hgt"]

# Weights of the overall score (OVR).  Calibration leaves height out and
# divides by 26; selection includes it and divides by 30.
CALIBRATION_WEIGHTS = {"stre": 2, "spd": 3, "jmp": 1, "endu": 2, "ins": 1, "dnk": 1, "ft": 1,
                       "fg": 1, "tp": 2, "oiq": 3, "diq": 4, "drb": 2, "pss": 2, "reb": 1}
CALIBRATION_DIVISOR = 26
SELECTION_WEIGHTS = {"hgt": 4, **CALIBRATION_WEIGHTS}
SELECTION_DIVISOR = 30

# The 41 model features, in model order, after the constant term.
FEATURES = [
    # per-36 family
    "minutes", "fg2m", "fg2a", "fg2_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "tov", "pf", "orb", "drb", "ast", "stl", "blk",
    # misc family
    "ast_to", "stl_to", "ft_fga", "win_pct",
    # advanced family
    "ts_pct", "efg_pct", "total_s_pct", "orb_pct", "drb_pct", "trb_pct", "ast_pct", "tov_pct",
    "stl_pct", "blk_pct", "usg_pct", "ppr", "pps", "ortg", "drtg", "per",
    # player and position
    "pos_value", "height", "weight", "age",
]
CONSTANT = "constant"

STAT_KEY = ["stat_id", "competition", "season"]
COHORT = ["competition", "season"]

# Anchors: every cohort is put on the primary anchor's scale, directly or
# through the secondary anchor.
PRIMARY_ANCHOR = "NBA"
SECONDARY_ANCHOR = "DLeague"

# Player-cleaning constants.
TERRITORY = "Puerto Rico"
PARENT_NATION = "United States"
POSITION_RECODES = {"G-F": "GF", "F-G": "GF", "F-C": "FC", "C-F": "FC"}

MIN_TOTAL_MINUTES = 36
ROSTER_MAX = 12
ROSTER_MIN = 8
PAGE_SIZE = 100

SITE_HOST = "https://hoopsdata.example.net"
FLAG_PREFIX = "https://flags.example.net/"
FLAG_SUFFIX = "/shiny/64.png"

FAMILIES = ["Per_36", "Misc_Stats", "Advanced_Stats"]
FAMILY_TABLES = {"Per_36": "per36_lines", "Misc_Stats": "misc_lines",
                 "Advanced_Stats": "advanced_lines"}
# Short family names used by the audits.
FAMILY_SHORT = {"Per_36": "per36", "Misc_Stats": "misc", "Advanced_Stats": "advanced"}


def _fields(spec: str) -> list[T.StructField]:
    kinds = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
             "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType()}
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, kinds[kind], True))
    return out


_KEY = "stat_id long, competition string, season int, player_id long, "

PLAYERS = T.StructType(_fields(
    "player_id long, name string, pos string, height int, weight double, birth_city string, "
    "birth_date date, nationality string, nationality2 string, national_team string, "
    "college string"))
PLAYER_COLS = PLAYERS.fieldNames()

PER36 = T.StructType(_fields(
    _KEY + "games int, minutes double, fgm double, fga double, fg_pct double, fg3m double, "
    "fg3a double, fg3_pct double, ftm double, fta double, ft_pct double, tov double, pf double, "
    "orb double, drb double, reb double, ast double, stl double, blk double, pts double"))
MISC = T.StructType(_fields(
    _KEY + "dbl_dbl int, tpl_dbl int, pts40 int, reb20 int, ast20 int, stl5 int, blk5 int, "
    "high_game int, techs int, hob double, ast_to double, stl_to double, ft_fga double, "
    "wins int, losses int, win_pct double, ows double, dws double, ws double"))
ADVANCED = T.StructType(_fields(
    _KEY + "ts_pct double, efg_pct double, total_s_pct double, orb_pct double, drb_pct double, "
    "trb_pct double, ast_pct double, tov_pct double, stl_pct double, blk_pct double, "
    "usg_pct double, ppr double, pps double, ortg double, drtg double, fic double, per double"))
FAMILY_SCHEMAS = {"Per_36": PER36, "Misc_Stats": MISC, "Advanced_Stats": ADVANCED}

# Page header of every stored measure, per family (the site's own spelling).
FAMILY_HEADERS = {
    "Per_36": {
        "games": "GP", "minutes": "MIN", "fgm": "FGM", "fga": "FGA", "fg_pct": "FG%",
        "fg3m": "3PM", "fg3a": "3PA", "fg3_pct": "3P%", "ftm": "FTM", "fta": "FTA",
        "ft_pct": "FT%", "tov": "TOV", "pf": "PF", "orb": "ORB", "drb": "DRB", "reb": "REB",
        "ast": "AST", "stl": "STL", "blk": "BLK", "pts": "PTS"},
    "Misc_Stats": {
        "dbl_dbl": "Dbl Dbl", "tpl_dbl": "Tpl Dbl", "pts40": "40 Pts", "reb20": "20 Reb",
        "ast20": "20 Ast", "stl5": "5 Stl", "blk5": "5 Blk", "high_game": "High Game",
        "techs": "Techs", "hob": "HOB", "ast_to": "Ast/TO", "stl_to": "Stl/TO",
        "ft_fga": "FT/FGA", "wins": "W's", "losses": "L's", "win_pct": "Win %", "ows": "OWS",
        "dws": "DWS", "ws": "WS"},
    "Advanced_Stats": {
        "ts_pct": "TS%", "efg_pct": "eFG%", "total_s_pct": "Total S %", "orb_pct": "ORB%",
        "drb_pct": "DRB%", "trb_pct": "TRB%", "ast_pct": "AST%", "tov_pct": "TOV%",
        "stl_pct": "STL%", "blk_pct": "BLK%", "usg_pct": "USG%", "ppr": "PPR", "pps": "PPS",
        "ortg": "ORtg", "drtg": "DRtg", "fic": "FIC", "per": "PER"},
}

POSITIONS_SHEET = T.StructType(_fields("sheet_row int, pos string, pos_value double"))
TEAMS_SHEET = T.StructType(_fields("sheet_row int, name string, iso3 string, iso2 string, rank int"))
WEIGHTS_SHEET = T.StructType(_fields("attr string, " + ", ".join(f"{r} double" for r in RATINGS)))
CRAWL = T.StructType(_fields(
    "page_id long, url string, fetched_at timestamp, http_status int, html string"))

RAW_RATINGS = T.StructType(_fields(_KEY + ", ".join(f"{c} double" for c in RATING_COLS)))

TABLE_SCHEMAS = {
    "players": PLAYERS, "per36_lines": PER36, "misc_lines": MISC, "advanced_lines": ADVANCED,
    "position_values": POSITIONS_SHEET, "national_teams": TEAMS_SHEET,
    "rating_weights": WEIGHTS_SHEET, "crawl_pages": CRAWL, "raw_ratings": RAW_RATINGS,
}
