"""Jobs compared with reference SQL run in DuckDB over the same tables, on the dirty copy of the
tables and at sf0.01."""

import pytest

from pyrocell.plans import archive, detections, live
from tests.conftest import assert_same_rows, duck

CASES = [
    (live.fires_clean, live.FIRES_CLEAN_SQL),
    (live.weather_clean, live.WEATHER_CLEAN_SQL),
    (live.fire_weather, live.FIRE_WEATHER_SQL),
    (live.fire_weather_by_snapshot, live.FIRE_WEATHER_BY_SNAPSHOT_SQL),
    (live.snapshot_inventory, live.SNAPSHOT_INVENTORY_SQL),
    (live.grid_key, live.GRID_KEY_SQL),
    (live.validate_fire_feed, live.VALIDATE_FIRE_FEED_SQL),
    (live.first_fires_per_fetch, live.FIRST_FIRES_PER_FETCH_SQL),
    (live.weather_cell_conflicts, live.WEATHER_CELL_CONFLICTS_SQL),
    (live.weather_coverage, live.WEATHER_COVERAGE_SQL),
    (live.extract_weather_json, live.EXTRACT_WEATHER_JSON_SQL),
    (archive.archive_clean, archive.ARCHIVE_CLEAN_SQL),
    (archive.historical_fires, archive.HISTORICAL_FIRES_SQL),
    (archive.archive_rejects, archive.ARCHIVE_REJECTS_SQL),
    (archive.archive_cause_year, archive.ARCHIVE_CAUSE_YEAR_SQL),
    (archive.archive_size_class_profile, archive.ARCHIVE_SIZE_CLASS_PROFILE_SQL),
    (archive.archive_duplicate_report, archive.ARCHIVE_DUPLICATE_REPORT_SQL),
    (archive.julian_to_date, archive.JULIAN_TO_DATE_SQL),
    (archive.normalize_label, archive.NORMALIZE_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))


MORE = [
    (detections.merge_detections, detections.MERGE_DETECTIONS_SQL),
    (detections.cell_daily_activity, detections.CELL_DAILY_ACTIVITY_SQL),
    (detections.hot_cells_top_k, detections.HOT_CELLS_TOP_K_SQL),
    (detections.daynight_confidence_summary, detections.DAYNIGHT_CONFIDENCE_SUMMARY_SQL),
    (detections.detection_persistence, detections.DETECTION_PERSISTENCE_SQL),
    (detections.feed_latency_daily, detections.FEED_LATENCY_DAILY_SQL),
    (detections.new_detections, detections.NEW_DETECTIONS_SQL),
    (detections.fires_near_history, detections.FIRES_NEAR_HISTORY_SQL),
    (archive.archive_state_year, archive.ARCHIVE_STATE_YEAR_SQL),
    (archive.archive_top_fires_by_state, archive.ARCHIVE_TOP_FIRES_BY_STATE_SQL),
    (archive.archive_monthly_seasonality, archive.ARCHIVE_MONTHLY_SEASONALITY_SQL),
    (archive.archive_containment_days, archive.ARCHIVE_CONTAINMENT_DAYS_SQL),
    (archive.archive_state_cause_share, archive.ARCHIVE_STATE_CAUSE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_more_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder, sql))
