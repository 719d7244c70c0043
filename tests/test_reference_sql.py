"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from courtside.plans import audit, league, pages, players, ratings, rosters

TABLES = ["per36_lines", "misc_lines", "advanced_lines", "players", "position_values",
          "national_teams", "rating_weights", "crawl_pages"]

CASES = [
    (ratings.consolidated_features, ratings.CONSOLIDATED_FEATURES_SQL),
    (ratings.min_exposure_lines, ratings.MIN_EXPOSURE_LINES_SQL),
    (ratings.score_linear, ratings.SCORE_LINEAR_SQL),
    (ratings.compute_raw_ratings, ratings.RAW_RATINGS_SQL),
    (ratings.overall_scores, ratings.OVERALL_SCORES_SQL),
    (ratings.anchor_seasons, ratings.ANCHOR_SEASONS_SQL),
    (ratings.overlap_pairs, ratings.OVERLAP_PAIRS_SQL),
    (ratings.fit_calibration_direct, ratings.FIT_CALIBRATION_DIRECT_SQL),
    (ratings.calibration_fits, ratings.CALIBRATION_FITS_SQL),
    (ratings.bridge_calibration, ratings.BRIDGE_CALIBRATION_SQL),
    (ratings.apply_calibration, ratings.APPLY_CALIBRATION_SQL),
    (ratings.adjusted_ratings, ratings.ADJUSTED_RATINGS_SQL),
    (ratings.selection_scores, ratings.SELECTION_SCORES_SQL),
    (ratings.two_point_rates, ratings.TWO_POINT_RATES_SQL),
    (ratings.season_ages, ratings.SEASON_AGES_SQL),
    (ratings.impute_weights, ratings.IMPUTE_WEIGHTS_SQL),
    (ratings.load_rating_weights, ratings.LOAD_RATING_WEIGHTS_SQL),
    (rosters.eligible_candidates, rosters.ELIGIBLE_CANDIDATES_SQL),
    (rosters.rank_squad_candidates, rosters.RANK_SQUAD_CANDIDATES_SQL),
    (rosters.top_k_per_squad, rosters.TOP_K_PER_SQUAD_SQL),
    (rosters.min_squad_size, rosters.MIN_SQUAD_SIZE_SQL),
    (rosters.squad_candidate_counts, rosters.SQUAD_CANDIDATE_COUNTS_SQL),
    (rosters.national_rosters, rosters.NATIONAL_ROSTERS_SQL),
    (rosters.explain_selection, rosters.EXPLAIN_SELECTION_SQL),
    (audit.check_cohort_counts, audit.CHECK_COHORT_COUNTS_SQL),
    (audit.check_row_totals, audit.CHECK_ROW_TOTALS_SQL),
    (audit.check_orphan_stats, audit.CHECK_ORPHAN_STATS_SQL),
    (audit.check_positions, audit.CHECK_POSITIONS_SQL),
    (audit.audit_store, audit.AUDIT_STORE_SQL),
    (league.load_national_teams, league.LOAD_NATIONAL_TEAMS_SQL),
    (league.load_positions, league.LOAD_POSITIONS_SQL),
    (league.flag_urls, league.FLAG_URLS_SQL),
    (league.birth_locations, league.BIRTH_LOCATIONS_SQL),
    (league.colleges_or_blank, league.COLLEGES_OR_BLANK_SQL),
    (league.active_teams, league.ACTIVE_TEAMS_SQL),
    (league.assign_team_ids, league.ASSIGN_TEAM_IDS_SQL),
    (league.team_records, league.TEAM_RECORDS_SQL),
    (league.clamp_ratings, league.CLAMP_RATINGS_SQL),
    (league.player_records, league.PLAYER_RECORDS_SQL),
    (players.drop_mismatched_players, players.DROP_MISMATCHED_PLAYERS_SQL),
    (players.merge_territory, players.MERGE_TERRITORY_SQL),
    (players.recode_positions, players.RECODE_POSITIONS_SQL),
    (players.repair_players, players.REPAIR_PLAYERS_SQL),
    (pages.latest_fetches, pages.LATEST_FETCHES_SQL),
    (pages.tag_competition, pages.TAG_COMPETITION_SQL),
    (audit.check_unknown_teams, league.CHECK_UNKNOWN_TEAMS_SQL),
]


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6) + 0.0
        if isinstance(v, dict):  # how DuckDB returns a struct
            return tuple(v.values())
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    df = job(spark, folder)
    rel = duck(folder).sql(sql)
    assert df.columns == rel.columns
    assert canon(df.collect()) == canon(rel.fetchall())
