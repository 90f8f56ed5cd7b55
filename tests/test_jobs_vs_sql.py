"""Each job over the Parquet tables equals its SQL statement run by DuckDB."""

from __future__ import annotations

import os

import pytest

from podium import jobs
from podium.plans import pipeline_sql, profiles_sql, reports_sql
from tests.oracle import assert_same, duck

CASES = [
    (jobs.clean_athletes, pipeline_sql.CLEAN_ATHLETES_SQL),
    (jobs.repair_medal_codes, pipeline_sql.REPAIR_MEDAL_CODES_SQL),
    (jobs.medal_table, pipeline_sql.MEDAL_TABLE_SQL),
    (jobs.season_aware_medal_table, pipeline_sql.SEASON_AWARE_MEDAL_TABLE_SQL),
    (jobs.integrate_athletes, pipeline_sql.INTEGRATE_ATHLETES_SQL),
    (jobs.engineer_features, pipeline_sql.ENGINEER_FEATURES_SQL),
    (jobs.athlete_etl_season_aware, pipeline_sql.ENRICHED_SEASON_AWARE_SQL),
    (jobs.null_counts, profiles_sql.NULL_COUNTS_SQL),
    (jobs.count_distinct, profiles_sql.COUNT_DISTINCT_SQL),
    (jobs.distinct_values, profiles_sql.DISTINCT_VALUES_SQL),
    (jobs.category_frequencies, profiles_sql.CATEGORY_FREQUENCIES_SQL),
    (jobs.correlation_matrix, profiles_sql.CORRELATION_MATRIX_SQL),
    (jobs.box_stats, profiles_sql.BOX_STATS_SQL),
    (jobs.box_stats_by_sport_sex, profiles_sql.BOX_STATS_BY_SPORT_SEX_SQL),
    (jobs.histogram, profiles_sql.HISTOGRAM_SQL),
    (jobs.kde, profiles_sql.KDE_SQL),
    (jobs.pair_grid, profiles_sql.PAIR_GRID_SQL),
    (jobs.athlete_career_summary, reports_sql.ATHLETE_CAREER_SUMMARY_SQL),
    (jobs.participation_by_year_sex, reports_sql.PARTICIPATION_BY_YEAR_SEX_SQL),
    (jobs.region_medal_totals, reports_sql.REGION_MEDAL_TOTALS_SQL),
    (jobs.sport_body_profile, reports_sql.SPORT_BODY_PROFILE_SQL),
    (jobs.sport_mean_measures, reports_sql.SPORT_MEAN_MEASURES_SQL),
    (jobs.namesakes, reports_sql.NAMESAKES_SQL),
    (jobs.host_advantage, reports_sql.HOST_ADVANTAGE_SQL),
    (jobs.medal_share_by_decade, reports_sql.MEDAL_SHARE_BY_DECADE_SQL),
    (jobs.first_medal_year, reports_sql.FIRST_MEDAL_YEAR_SQL),
    (jobs.medal_rate_by_age_band, reports_sql.MEDAL_RATE_BY_AGE_BAND_SQL),
    (jobs.hierarchical_impute_levels, reports_sql.HIERARCHICAL_IMPUTE_LEVELS_SQL),
    (jobs.imputation_shift_check, reports_sql.IMPUTATION_SHIFT_CHECK_SQL),
    (jobs.invert_noc_lookup, reports_sql.INVERT_NOC_LOOKUP_SQL),
    (jobs.lookup_head, reports_sql.LOOKUP_HEAD_SQL),
    (jobs.combine_tallies, reports_sql.COMBINE_TALLIES_SQL),
    (jobs.drop_incomplete_tallies, reports_sql.DROP_INCOMPLETE_TALLIES_SQL),
    (jobs.nocs_without_region, reports_sql.NOCS_WITHOUT_REGION_SQL),
    (jobs.keys_without_tally, reports_sql.KEYS_WITHOUT_TALLY_SQL),
    (jobs.duplicate_entry_groups, reports_sql.DUPLICATE_ENTRY_GROUPS_SQL),
    (jobs.team_noc_mismatch, reports_sql.TEAM_NOC_MISMATCH_SQL),
    (jobs.medal_key_collisions, reports_sql.MEDAL_KEY_COLLISIONS_SQL),
    (jobs.input_validation_report, reports_sql.INPUT_VALIDATION_REPORT_SQL),
    (jobs.integration_checks, reports_sql.INTEGRATION_CHECKS_SQL),
    (jobs.medal_rows_vs_tally, reports_sql.MEDAL_ROWS_VS_TALLY_SQL),
    (jobs.largest_sports, reports_sql.LARGEST_SPORTS_SQL),
    (jobs.top_teams_in_largest_sport, reports_sql.TOP_TEAMS_IN_LARGEST_SPORT_SQL),
    (jobs.top_athletes_in_largest_sport, reports_sql.TOP_ATHLETES_IN_LARGEST_SPORT_SQL),
    (jobs.top_teams_by_male_entries, reports_sql.TOP_TEAMS_BY_MALE_ENTRIES_SQL),
    (jobs.top_sports_by_bmi, reports_sql.TOP_SPORTS_BY_BMI_SQL),
    (jobs.top_teams_in_year, reports_sql.TOP_TEAMS_IN_YEAR_SQL),
    (jobs.top_teams_by_medal_tally_in_year, reports_sql.TOP_TEAMS_BY_MEDAL_TALLY_IN_YEAR_SQL),
    (jobs.athlete_etl, pipeline_sql.ENGINEER_FEATURES_SQL),
    (jobs.write_enriched_csv, pipeline_sql.ENGINEER_FEATURES_SQL),
    (jobs.stage_json_roundtrip, reports_sql.STAGE_JSON_ROUNDTRIP_SQL),
    (jobs.extract_stage, reports_sql.EXTRACT_STAGE_SQL),
]

ORDERED = {jobs.lookup_head}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not found")
    con = duck(data_dir)
    assert_same(job(spark, data_dir), con, sql, ordered=job in ORDERED)
