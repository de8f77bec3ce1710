"""Compare each job's output on the sample tables with its reference DuckDB query."""

import math

import pytest

from freshet.plans import floods, imagery, landuse, refresh, serving, training, weather
from freshet.plans.floods import sql as floods_sql
from freshet.plans.imagery import sql as imagery_sql
from freshet.plans.landuse import sql as landuse_sql
from freshet.plans.refresh import sql as refresh_sql
from freshet.plans.serving import sql as serving_sql
from freshet.plans.training import sql as training_sql
from freshet.plans.weather import sql as weather_sql
from tests.support import assert_matches_sql, run_job, sample_dir

EXPECTED_SQL = {
    weather.collect_snapshot: weather_sql.SNAPSHOT,
    weather.backfill_poll_log: weather_sql.POLL_LOG,
    weather.report_poll_outcomes: weather_sql.POLL_OUTCOMES,
    weather.collect_grid_series: weather_sql.GRID_SERIES,
    weather.link_places_to_grid: weather_sql.PLACE_GRID_NODES,
    weather.average_state_rainfall: weather_sql.STATE_RAINFALL,
    weather.compare_grid_with_observed: weather_sql.GRID_BIAS,
    weather.list_nearest_stations: weather_sql.NEAREST_STATIONS_BY_STATE,
    weather.assign_stations: weather_sql.STATE_STATIONS,
    weather.collect_station_history: weather_sql.STATION_HISTORY,
    weather.link_places_to_stations: weather_sql.PLACE_STATIONS,
    weather.load_observations: weather_sql.OBSERVATIONS,
    weather.window_collected_weather: weather_sql.COLLECTED_WINDOW_FEATURES,
    weather.deduplicate_readings: weather_sql.FIRST_READINGS,
    weather.fill_and_scale_readings: weather_sql.SCALED_READINGS,
    weather.summarise_days: weather_sql.DAILY_WEATHER,
    weather.update_window_features: weather_sql.WINDOW_FEATURES,
    weather.average_city_features: weather_sql.CITY_MEANS,
    weather.count_missing_values: weather_sql.MISSING_VALUES,
    weather.reconcile_windows: weather_sql.WINDOW_RECONCILIATION,
    weather.find_window_gaps: weather_sql.WINDOW_GAPS,
    floods.locate_places: floods_sql.PLACE_STATES,
    floods.audit_admin_codes: floods_sql.ADMIN_CODE_AUDIT,
    floods.inspect_archive: floods_sql.GEOCODED_ARCHIVE,
    floods.extract_archive_floods: floods_sql.ARCHIVE_FLOODS,
    floods.locate_archive_floods: floods_sql.ALL_STATE_FLOODS,
    floods.clean_located_floods: floods_sql.CLEANED_FLOODS,
    floods.trace_archive_filters: floods_sql.ARCHIVE_FILTER_COUNTS,
    floods.geocode_reports: floods_sql.GEOCODED_REPORTS,
    floods.extract_report_floods: floods_sql.REPORT_FLOODS,
    floods.trace_report_filters: floods_sql.REPORT_FILTER_COUNTS,
    floods.merge_reports_into_episodes: floods_sql.EPISODES,
    floods.merge_flood_events: floods_sql.EVENTS,
    floods.count_events: floods_sql.EVENT_COUNTS,
    floods.match_catalogues: floods_sql.CATALOGUE_MATCHES,
    floods.attach_daily_weather: floods_sql.EVENT_WEATHER,
    floods.measure_antecedent_rain: floods_sql.ANTECEDENT_RAIN,
    floods.find_event_imagery: floods_sql.EVENT_IMAGERY,
    floods.summarise_state_months: floods_sql.STATE_MONTHS,
    floods.compare_source_ranges: floods_sql.SOURCE_DATE_RANGES,
    imagery.find_first_scenes: imagery_sql.FIRST_SCENES,
    imagery.backfill_weekly_scenes: imagery_sql.WEEKLY_SCENES,
    imagery.screen_image_log: imagery_sql.VALIDATED_LOG,
    imagery.verify_metadata_init: imagery_sql.IMAGE_METADATA,
    imagery.update_image_features: imagery_sql.WEEKLY_FEATURES,
    imagery.count_shared_coverage: imagery_sql.SHARED_COVERAGE,
    imagery.pivot_image_counts: imagery_sql.WIDE_COUNTS,
    landuse.screen_land_use: landuse_sql.VALIDATED_PARCELS,
    landuse.repair_land_use: landuse_sql.REPAIRED_PARCELS,
    landuse.select_parcels_in_box: landuse_sql.PARCELS_IN_LAGOS_BOX,
    landuse.export_map_layers: landuse_sql.MAP_FEATURES,
    landuse.export_map_documents: landuse_sql.MAP_FEATURES,
    landuse.measure_parcels: landuse_sql.PARCEL_AREAS,
    landuse.total_areas: landuse_sql.TYPE_AREAS,
    landuse.update_areas: landuse_sql.UPDATED_AREAS,
    landuse.pivot_areas: landuse_sql.WIDE_AREAS,
    landuse.find_misfiled_parcels: landuse_sql.STATE_MISMATCH_PARCELS,
    landuse.measure_flood_exposure: landuse_sql.FLOOD_EXPOSURE,
    training.attach_windows_to_reports: training_sql.REPORT_WINDOWS,
    training.check_training_schema: training_sql.SCHEMA_CHECK_RESULTS,
    training.profile_features: training_sql.FEATURE_PROFILE,
    training.sample_stores: training_sql.TABLE_SAMPLES,
    serving.publish_serving_tables: serving_sql.SERVING_MEASURES,
    serving.export_json_records: serving_sql.JSON_RECORDS,
    serving.chart_state: serving_sql.LAGOS_CHARTS,
    refresh.rehearse_restart: refresh_sql.STAGE_ROW_COUNTS,
}

EXPECTED_SQL_IGNORING_SPLIT = {
    training.build_training_table: training_sql.TRAINING_ROWS,
    training.merge_features: training_sql.FEATURE_ROWS,
    training.merge_climate_features: training_sql.CLIMATE_FEATURE_ROWS,
}


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=job_name)
def test_job_matches_sql(spark, sample, sample_output, job):
    assert_matches_sql(
        run_job(job, spark, sample, sample_output), sample, EXPECTED_SQL[job]
    )


@pytest.mark.parametrize("job", EXPECTED_SQL_IGNORING_SPLIT, ids=job_name)
def test_job_with_train_test_split_matches_sql(spark, sample, sample_output, job):
    df = job(spark, sample, sample_output)
    assert_matches_sql(df.drop("split"), sample, EXPECTED_SQL_IGNORING_SPLIT[job])
    split_counts = dict(df.groupBy("split").count().collect())
    assert split_counts["test"] == math.ceil(
        (split_counts["train"] + split_counts["test"]) / 5
    )


def test_collected_features_match_sql(spark, sample, sample_output):
    df = training.merge_collected_features(spark, sample, sample_output)
    assert_matches_sql(
        df.drop("obs_id", "split"), sample, training_sql.COLLECTED_FEATURE_ROWS
    )


def test_incremental_window_refresh_matches_full_recompute(spark, sample):
    refreshed_df = weather.refresh_recent_windows(spark, sample)
    assert_matches_sql(refreshed_df, sample, weather_sql.REFRESHED_WINDOW_FEATURES)


@pytest.mark.parametrize(
    "job",
    [
        floods.geocode_reports,
        floods.match_catalogues,
        weather.link_places_to_stations,
        weather.load_observations,
        serving.publish_serving_tables,
    ],
    ids=job_name,
)
def test_job_matches_sql_with_broadcast_joins_disabled(spark, no_broadcasts, job):
    input_dir = sample_dir("sf0.001")
    assert_matches_sql(job(spark, input_dir), input_dir, EXPECTED_SQL[job])
