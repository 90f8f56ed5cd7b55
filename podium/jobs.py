"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``athlete_events``, ``noc_regions``, ``summer_medals``,
``winter_medals`` and ``entry_feed``. Jobs that write files put them under a
fresh folder of the shared checkpoint root (see ``podium.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import presets
from podium.operators import dependencies, distributions, profile, relational, similar, spelling
from podium.plans import careers, checks, estimates, etl, feed_reports, people, pipeline, questions, reports
from podium.sources import feed, files
from podium.streaming import feed_tables, incremental, ingest, refresh, windows
from podium.session import materialize, new_run_dir, spread, stored
from podium.sources.tables import read_table, table_path

CATEGORICAL = ["Sex", "Season", "Medal", "NOC", "Team"]
FREQUENCY_COLUMNS = ["Medal", "Sex", "NOC", "Team"]
MEASURES = list(presets.MEASURES)
NUMERIC = list(presets.NUMERIC_COLUMNS)
DEPENDENCY_COLUMNS = ["ID", "Name", "Sex", "Team", "NOC", "Games", "Year", "Season", "City", "Sport", "Event"]


def _athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athlete_events")


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "noc_regions")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.clean_athletes(_athletes(spark, data_dir), _regions(spark, data_dir))


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.repair_medal_codes(read_table(spark, data_dir, "summer_medals"), _regions(spark, data_dir))


def _medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.medal_table(_repaired(spark, data_dir), read_table(spark, data_dir, "winter_medals"))


def _integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.integrate_athletes(_clean(spark, data_dir), _regions(spark, data_dir),
                                       _medals(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str, season_aware: bool = False) -> DataFrame:
    return pipeline.enrich(_athletes(spark, data_dir), _regions(spark, data_dir),
                           read_table(spark, data_dir, "summer_medals"),
                           read_table(spark, data_dir, "winter_medals"), season_aware=season_aware)


# Pipeline stages -----------------------------------------------------------

def clean_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned athlete entries (imputed, repaired, encoded, deduplicated)."""
    return _clean(spark, data_dir)


def repair_medal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer tallies with missing codes recovered from the reversed lookup and name patches."""
    return _repaired(spark, data_dir)


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tally per (NOC, Year); summer beats winter in a shared year."""
    return _medals(spark, data_dir)


def season_aware_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tally per (NOC, Year, Season)."""
    return pipeline.season_aware_medal_table(_repaired(spark, data_dir), read_table(spark, data_dir, "winter_medals"))


def integrate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned entries with Region and their (NOC, Year) tally."""
    return _integrated(spark, data_dir)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated entries with the yearly medal total and BMI."""
    return _enriched(spark, data_dir)


def athlete_etl_season_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched entries joined to the tally of their own season."""
    return _enriched(spark, data_dir, season_aware=True)


# Profiles ------------------------------------------------------------------

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw entries."""
    return profile.null_counts(_athletes(spark, data_dir))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column, without and with missing counted as a value."""
    return profile.count_distinct(_athletes(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the categorical columns, null included."""
    return profile.distinct_values(_athletes(spark, data_dir), CATEGORICAL)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null value of Medal, Sex, NOC and Team."""
    return profile.category_frequencies(_athletes(spark, data_dir), FREQUENCY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return profile.correlation_matrix(_athletes(spark, data_dir), NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot figures of Age, Height and Weight."""
    long = distributions.long_values(_athletes(spark, data_dir), MEASURES)
    return distributions.box_stats(long, ["column_name"])


def box_stats_by_sport_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot figures of Height and Weight per (Sport, Sex)."""
    rows = _athletes(spark, data_dir).where("Sport IS NOT NULL AND Sex IS NOT NULL")
    long = distributions.long_values(rows, ["Height", "Weight"], keys=["Sport", "Sex"], name="measure")
    return distributions.box_stats(long, ["Sport", "Sex", "measure"])


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of Age, Height and Weight from fixed-size sketches."""
    long = distributions.long_values(_athletes(spark, data_dir), MEASURES)
    return distributions.approx_quartiles(long, ["column_name"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of Age, Height and Weight."""
    return distributions.histogram(distributions.long_values(_athletes(spark, data_dir), MEASURES))


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of Age, Height and Weight on a 200-point grid."""
    return distributions.kde(distributions.long_values(_athletes(spark, data_dir), MEASURES))


def approx_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density from linearly binned values, bounded work for any table size."""
    return distributions.approx_kde(distributions.long_values(_athletes(spark, data_dir), MEASURES))


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional bin counts of every pair of numeric columns."""
    return distributions.pair_bins(_athletes(spark, data_dir), NUMERIC)


# Reports -------------------------------------------------------------------

def athlete_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete: entries, Games, first and last year, medals by colour."""
    return reports.athlete_career_summary(_athletes(spark, data_dir))


def participation_by_year_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and distinct athletes per (Year, Season, Sex)."""
    return reports.participation_by_year_sex(_athletes(spark, data_dir))


def region_medal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time medal totals per region of the medal table."""
    return reports.region_medal_totals(_medals(spark, data_dir), _regions(spark, data_dir))


def sport_body_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, height, weight and BMI per (Sport, Sex) of the enriched entries."""
    return reports.sport_body_profile(_enriched(spark, data_dir))


def sport_mean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean Height and Weight per (Sex, Sport), the imputation's group means."""
    return reports.sport_mean_measures(_athletes(spark, data_dir))


def hierarchical_impute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entries with Height and Weight filled from (Sex, Sport, Event) up to (Sex)."""
    return reports.hierarchical_impute_levels(_athletes(spark, data_dir))


def imputation_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread per (measure, Sex) before and after imputation."""
    return reports.imputation_shift_check(_athletes(spark, data_dir))


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by several IDs."""
    return reports.namesakes(_athletes(spark, data_dir))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows per entry of each host region at home against its other Games."""
    return reports.host_advantage(_clean(spark, data_dir), read_table(spark, data_dir, "summer_medals"),
                                  read_table(spark, data_dir, "winter_medals"))


def medal_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's tallied medals per decade and its share of the decade's medals."""
    return reports.medal_share_by_decade(_medals(spark, data_dir), _regions(spark, data_dir))


def first_medal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Games at which each team won a medal of each colour."""
    return reports.first_medal_year(_clean(spark, data_dir))


def medal_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows per entry by Sex and five-year band of recorded age."""
    return reports.medal_rate_by_age_band(_athletes(spark, data_dir))


def invert_noc_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region to code, the greatest code winning."""
    return reports.invert_noc_lookup(_regions(spark, data_dir))


def lookup_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 60 lookup rows in code order."""
    return reports.lookup_head(_regions(spark, data_dir))


def combine_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer tallies patched from winter ones by (Year, code)."""
    return reports.combine_tallies(read_table(spark, data_dir, "summer_medals"),
                                   read_table(spark, data_dir, "winter_medals"))


def drop_incomplete_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer tallies without a null."""
    return reports.drop_incomplete_tallies(read_table(spark, data_dir, "summer_medals"))


# Checks --------------------------------------------------------------------

def nocs_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of entries that the lookup cannot resolve."""
    return checks.nocs_without_region(_athletes(spark, data_dir), _regions(spark, data_dir))


def keys_without_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """(NOC, Year) pairs of cleaned entries without a tally."""
    return checks.keys_without_tally(_clean(spark, data_dir), _medals(spark, data_dir))


def duplicate_entry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return checks.duplicate_entry_groups(_athletes(spark, data_dir))


def team_noc_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose Team disagrees with the region of their code."""
    return checks.team_noc_mismatch(_athletes(spark, data_dir), _regions(spark, data_dir))


def medal_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Year, NOC) pairs tallied in both seasons' files."""
    return checks.medal_key_collisions(read_table(spark, data_dir, "summer_medals"),
                                       read_table(spark, data_dir, "winter_medals"))


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each basic expectation of the four inputs."""
    return checks.input_validation_report(_athletes(spark, data_dir), _regions(spark, data_dir),
                                          read_table(spark, data_dir, "summer_medals"),
                                          read_table(spark, data_dir, "winter_medals"))


def integration_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows kept, dropped and unresolved by integration."""
    # The cleaned rows feed five of the counts: stored once, they are cleaned once.
    clean = materialize(_clean(spark, data_dir))
    medals = _medals(spark, data_dir)
    integrated = pipeline.integrate_athletes(clean, _regions(spark, data_dir), medals)
    return checks.integration_checks(clean, integrated, _repaired(spark, data_dir), medals)


def medal_rows_vs_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tallied medals next to the cleaned entries with a medal, per (NOC, Year)."""
    return checks.medal_rows_vs_tally(_clean(spark, data_dir), _medals(spark, data_dir))


# Questions -----------------------------------------------------------------

def largest_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sport or sports with the most cleaned entries."""
    return questions.largest_sports(_clean(spark, data_dir))


def top_teams_in_largest_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the largest sport, the 20 teams with most medal rows."""
    return questions.top_teams_in_largest_sport(_clean(spark, data_dir))


def top_athletes_in_largest_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the largest sport, the 20 names with most medal rows."""
    return questions.top_athletes_in_largest_sport(_clean(spark, data_dir))


def top_sports_by_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sports with the highest mean BMI."""
    return questions.top_sports_by_bmi(_enriched(spark, data_dir))


def top_teams_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 teams with most enriched entries in 2016."""
    return questions.top_teams_in_year(_enriched(spark, data_dir))


def top_teams_by_medal_tally_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 teams with most tallied medals in 2016, each tally counted once."""
    return questions.top_teams_by_medal_tally_in_year(_enriched(spark, data_dir))


def top_teams_by_male_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 teams with most male entries."""
    return questions.top_teams_by_male_entries(_clean(spark, data_dir))


# Jobs that write files -----------------------------------------------------

def _inputs(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in etl.INPUTS}


def athlete_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job with stored stages; returns the CSV output re-read."""
    run = new_run_dir(spark, "athlete_etl")
    return etl.athlete_etl(spark, _inputs(data_dir), f"{run}/output", f"{run}/work")


def extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage copies of the four inputs and their present and missing counts per column."""
    run = new_run_dir(spark, "extract_stage")
    return etl.extract_stage(spark, _inputs(data_dir), f"{run}/work")


def write_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched entries written as CSV files and read back."""
    run = new_run_dir(spark, "write_enriched_csv")
    return etl.write_enriched_csv(spark, _enriched(spark, data_dir), f"{run}/output")


def stage_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw entries saved as JSON stage files and restored."""
    run = new_run_dir(spark, "stage_json_roundtrip")
    return etl.stage_json_roundtrip(spark, _athletes(spark, data_dir), f"{run}/stage")


# Feed jobs -----------------------------------------------------------------

FEED_GLOB = "entry_feed.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsing is CPU-bound: a feed held in few files is spread over all cores first.
    return spread(read_table(spark, data_dir, "entry_feed"))


def _feed_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder and name pattern of the feed's files: the table is one file, or a folder of them."""
    path = table_path(data_dir, "entry_feed")
    return (path, "*") if files.is_folder(spark, path) else (data_dir, FEED_GLOB)


def _ingested_store(spark: SparkSession, data_dir: str) -> ingest.FeedStore:
    """Run the ingestion stream over the feed of ``data_dir`` into a fresh store."""
    folder, pattern = _feed_files(spark, data_dir)
    return ingest.ingest_folder(spark, folder, ingest.FeedStore(new_run_dir(spark, "feed")), pattern)


def feed_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines parsed into typed entries."""
    return feed.feed_csv_parse(_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines rejected by the parser, with the reason."""
    return feed.feed_quarantine(_feed(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, byte-order marks, rejected and replayed lines, arrival span."""
    return feed_reports.file_summary(_feed(spark, data_dir))


def stream_ingest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries appended by the ingestion stream: valid lines without replays."""
    return ingest.ingested_entries(spark, _ingested_store(spark, data_dir))


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested entries that arrived more than an hour after emission."""
    return feed_tables.late_lines(ingest.ingested_entries(spark, _ingested_store(spark, data_dir)))


def stream_entries_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time entries per hour of emission from the windowed stream, open windows closed at the end."""
    run = new_run_dir(spark, "feed_windows")
    lines = ingest.feed_source(spark, *_feed_files(spark, data_dir))
    windows.start_window_counts(lines, f"{run}/windows", f"{run}/_checkpoint").awaitTermination()
    return windows.close_open_windows(spark, f"{run}/windows", _feed(spark, data_dir))


def feed_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every entry delivered by the feed, kept by merge."""
    return ingest.current_entries(spark, _ingested_store(spark, data_dir))


def stream_medals_by_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running medal counts per code over the feed's current entries."""
    return ingest.medal_counts(spark, _ingested_store(spark, data_dir))


def merge_feed_into_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The athlete table with the feed's current entries merged in, as its next version."""
    run = new_run_dir(spark, "athletes_merged")
    latest = ingest.current_entries(spark, _ingested_store(spark, data_dir))
    return incremental.merge_into_table(spark, f"{run}/athletes", _athletes(spark, data_dir), latest)


def athlete_etl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched output recomputed over the athlete entries merged with the feed."""
    run = new_run_dir(spark, "athlete_etl_incremental")
    store = ingest.FeedStore(f"{run}/feed")
    return incremental.refresh_enriched(
        spark, *_feed_files(spark, data_dir), store, _athletes(spark, data_dir), _regions(spark, data_dir),
        read_table(spark, data_dir, "summer_medals"), read_table(spark, data_dir, "winter_medals"),
        f"{run}/output")


def fill_values_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputation's fill values before and after the feed, whose merge rewrites only what changed."""
    store = refresh.EnrichedStore(spark, f"{new_run_dir(spark, 'enriched')}/store", _regions(spark, data_dir),
                                  materialize(_medals(spark, data_dir)))
    store.start(_athletes(spark, data_dir))
    before = store.figures()
    store.deliver(ingest.current_entries(spark, _ingested_store(spark, data_dir)))
    return refresh.moved_fills(before, store.figures())


def feed_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of Height, Weight or Medal that the feed made to an entry it had delivered before."""
    return feed_tables.correction_log(ingest.ingested_entries(spark, _ingested_store(spark, data_dir)))


def feed_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the feed would do to the athlete entries, for review before the merge."""
    latest = ingest.current_entries(spark, _ingested_store(spark, data_dir))
    return feed_tables.merge_preview(_athletes(spark, data_dir), latest)


def current_medal_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medal standings of every Games with the feed's entries and corrections applied."""
    return reports.medal_standings(merge_feed_into_athletes(spark, data_dir))


# People ----------------------------------------------------------------------

def resolve_athlete_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person id for athletes registered under several ids."""
    return people.resolve_athlete_ids(_athletes(spark, data_dir))


def fill_from_own_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entries with missing measures taken from the same athlete's nearest entry."""
    return people.fill_from_own_entries(_athletes(spark, data_dir))


def sort_entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned entries with their position in ascending order of year."""
    return relational.numbered(_clean(spark, data_dir), "Year")


def retained_athletes_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Games, how many of its athletes compete again at the next Games of that season."""
    return careers.retained_athletes(_athletes(spark, data_dir))


def career_survival_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long careers last in each sport, unfinished ones allowed for."""
    return careers.career_survival(_athletes(spark, data_dir))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with their strength, from who beat whom in every event."""
    return careers.team_strength(_athletes(spark, data_dir))


# Data quality ------------------------------------------------------------------

def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region meant by every team and country name of the entries and tallies, misspelt ones included."""
    names = _athletes(spark, data_dir).select(F.col("Team").alias("name"))
    for table in ("summer_medals", "winter_medals"):
        names = names.unionAll(read_table(spark, data_dir, table).select("Country_Name"))
    regions = _regions(spark, data_dir).select("region").where(F.col("region") != presets.NA_TEXT)
    return spelling.nearest_spellings(names.dropna().distinct(), regions.distinct()).withColumnRenamed("match", "region")


def find_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the entries determine others; the rows that break each rule are stored beside the result."""
    entries = spread(_athletes(spark, data_dir).select(*DEPENDENCY_COLUMNS))
    found = dependencies.find_dependencies(entries, DEPENDENCY_COLUMNS)
    if found:
        stored(dependencies.breaking_rows(entries, found), "breaking-rows")
    return spark.createDataFrame([(",".join(d.determinant), d.dependent, d.breaking_rows) for d in found],
                                 "determinant string, dependent string, breaking_rows long")


def fill_from_similar_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entries with Height and Weight filled from the most similar complete entries of the same sex and sport."""
    eligible = F.col("Sex").isin(*presets.SEXES) & F.col("Sport").isNotNull()
    return similar.fill_from_similar(_athletes(spark, data_dir), ["Sex", "Sport"],
                                     {"Height": ["Age", "Weight"], "Weight": ["Age", "Height"]}, eligible)


def unusual_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose age, height and weight together are unusual for their sex and sport."""
    return careers.unusual_bodies(_athletes(spark, data_dir))


# Estimates and models --------------------------------------------------------

def approx_distinct_athletes_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and sketch-estimated distinct athletes per sport."""
    return estimates.approx_distinct_athletes_by_sport(_athletes(spark, data_dir))


def approx_top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 teams with most raw medal rows."""
    return estimates.approx_top_teams(_athletes(spark, data_dir))


def height_regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions of missing heights from weight, sex and sport."""
    return estimates.height_regression_impute(_athletes(spark, data_dir))


def chained_impute_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entries with Age, Height and Weight imputed by chained regressions."""
    return estimates.chained_impute_measures(_athletes(spark, data_dir))


def medal_win_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled medal chance of every enriched entry."""
    return estimates.medal_win_classifier(_enriched(spark, data_dir))
