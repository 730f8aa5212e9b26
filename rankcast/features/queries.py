"""Named feature queries. Each takes a Spark session and the input table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from rankcast.domain import CAR_KEY, FEATURES, FIRST_TEST_SEASON, LABEL, TEAM_KEY
from rankcast.features import maintenance, reports
from rankcast.features.as_published import compute_point_in_time_form
from rankcast.features.history import (
    CONSTRUCTOR,
    DRIVER,
    constructor_history,
    constructor_history_by_car,
    build_driver_history,
)
from rankcast.features.lookup import upcoming_features
from rankcast.features.table import (
    build_features,
    build_candidate_rows,
    summary_aggregates,
)
from rankcast.features.timeline import (
    STANDINGS_AFTER_RACE,
    Timeline,
    attach_standings,
    label_results,
)
from rankcast.operators.profiles import (
    approximate_quantiles,
    correlations,
    population_stability_index,
)
from rankcast.plans.features import read_feature_file, write_feature_file
from rankcast.sources.schemas import (
    CONSTRUCTOR_STANDINGS,
    CORRECTIONS,
    DRIVER_STANDINGS,
    RACES,
    RESULTS,
    STARTING_GRIDS,
)
from rankcast.sources.storage import create_scratch_folder
from rankcast.sources.tables import RaceTables, read_table

NEW_SEASON = 2024
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _load_timeline(spark: SparkSession, folder: str) -> Timeline:
    return Timeline.of(
        read_table(spark, folder, RACES), read_table(spark, folder, RESULTS)
    )


def _load_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_features(RaceTables.read(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled table of seven pre-race features, write it as CSV and read it back."""
    output_dir = create_scratch_folder(spark)
    write_feature_file(RaceTables.read(spark, folder), output_dir)
    return read_feature_file(spark, output_dir)


def feature_table_by_car(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table with car-level constructor history, which leaks teammates' results."""
    return build_features(RaceTables.read(spark, folder), by_car=True)


def feature_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the row count, podium rate, seasons and feature means of the CSV file used for training."""
    mean_exprs = [avg(name).alias(f"mean_{name}") for name in FEATURES]
    return feature_table(spark, folder).agg(*summary_aggregates(), *mean_exprs)


def append_new_season(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest season to a stored table of earlier seasons and return the appended rows."""
    tables = RaceTables.read(spark, folder)
    output_dir = create_scratch_folder(spark)
    maintenance.overwrite_season_partitions(
        build_features(tables).filter(col("season") < NEW_SEASON), output_dir
    )
    maintenance.append_seasons(tables, output_dir, NEW_SEASON)
    return maintenance.read_season_partitions(spark, output_dir).filter(
        col("season") >= NEW_SEASON
    )


def labelled_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw result row with its calendar entry and podium label."""
    return label_results(
        read_table(spark, folder, RACES), read_table(spark, folder, RESULTS)
    )


def results_with_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Join each result to the post-race driver and constructor standings."""
    input_dfs = [
        read_table(spark, folder, table)
        for table in (RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS)
    ]
    return attach_standings(*input_dfs).select(
        *CAR_KEY, "constructor_id", "position_order", *STANDINGS_AFTER_RACE
    )


def chronological_results(spark: SparkSession, folder: str) -> DataFrame:
    """Assign chronological row numbers to all results, both globally and per driver."""
    return _load_timeline(spark, folder).numbered()


def driver_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's rolling mean finishing position over the previous five races."""
    return build_driver_history(_load_timeline(spark, folder)).select(
        *CAR_KEY, DRIVER.form, "positions_used"
    )


def constructor_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each constructor's rolling mean finishing position across all its cars over the previous five races."""
    return constructor_history(_load_timeline(spark, folder)).select(
        *TEAM_KEY, "cars", CONSTRUCTOR.form, "positions_used"
    )


def constructor_form_by_car(spark: SparkSession, folder: str) -> DataFrame:
    """Compute constructor form over the previous five car results, which may include a teammate's in the same race."""
    return constructor_history_by_car(_load_timeline(spark, folder)).select(
        *CAR_KEY, CONSTRUCTOR.id, CONSTRUCTOR.form
    )


def driver_prior_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's championship points and position before each race."""
    history = build_driver_history(
        _load_timeline(spark, folder), read_table(spark, folder, DRIVER_STANDINGS)
    )
    return history.select(*CAR_KEY, "previous_race_id", DRIVER.points, DRIVER.position)


def constructor_prior_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each constructor's championship points and position before each race."""
    history = constructor_history(
        _load_timeline(spark, folder), read_table(spark, folder, CONSTRUCTOR_STANDINGS)
    )
    return history.select(
        *TEAM_KEY, "previous_race_id", CONSTRUCTOR.points, CONSTRUCTOR.position
    )


def constructor_prior_standings_by_car(spark: SparkSession, folder: str) -> DataFrame:
    """Return constructor standings as of the previous car result, flagging those from the same race."""
    history = constructor_history_by_car(
        _load_timeline(spark, folder), read_table(spark, folder, CONSTRUCTOR_STANDINGS)
    )
    return history.select(
        *CAR_KEY, CONSTRUCTOR.id, CONSTRUCTOR.points, CONSTRUCTOR.position, "same_race"
    )


def upcoming_race_features(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the seven features for every car on a starting grid from historical data."""
    return upcoming_features(
        RaceTables.read(spark, folder), read_table(spark, folder, STARTING_GRIDS)
    )


def driver_form_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time driver form using only results published before race day."""
    return compute_point_in_time_form(
        read_table(spark, folder, RACES), read_table(spark, folder, RESULTS)
    )


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the results excluded from the feature table by drop reason."""
    tables = RaceTables.read(spark, folder)
    return reports.count_rows_by_drop_reason(
        build_candidate_rows(Timeline.of(tables.races, tables.results), tables)
    )


def teammate_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often car-level constructor history changes features or leaks the current race's outcome."""
    return reports.measure_teammate_leakage(
        _load_timeline(spark, folder), read_table(spark, folder, CONSTRUCTOR_STANDINGS)
    )


def form_length_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how well form over 3, 5, 10 and 20 races predicts the next finishing position."""
    return reports.compare_form_lengths(_load_timeline(spark, folder))


def podium_rate_by_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the podium rate by grid position and season."""
    return reports.compute_podium_rate_by_grid(_load_timeline(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label over the training seasons."""
    return correlations(
        _load_features(spark, folder).filter(col("season") < FIRST_TEST_SEASON),
        [LABEL, *FEATURES],
    )


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC for the podium label on the train and test splits."""
    return reports.compute_single_feature_auc(_load_features(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) per holdout season against the training seasons."""
    return population_stability_index(
        _load_features(spark, folder),
        "season",
        col("season") < FIRST_TEST_SEASON,
        FEATURES,
    )


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each feature, grouped by podium label."""
    return approximate_quantiles(
        _load_features(spark, folder), [LABEL], FEATURES, PERCENTILES
    )
