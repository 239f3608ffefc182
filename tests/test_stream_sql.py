"""Streaming jobs over the stored feed against the batch results stated in SQL."""

import pytest

from airseries.plans import feed, live
from support import assert_same, duck

CASES = [
    (live.live_reading_report, feed.READING_REPORT_BATCH_SQL),
    (live.live_reading_report_by_city, live.LIVE_READING_REPORT_BY_CITY_SQL),
    (live.stream_running_mean_global, live.STREAM_RUNNING_MEAN_GLOBAL_SQL),
    (live.stream_running_mean_by_city, live.STREAM_RUNNING_MEAN_BY_CITY_SQL),
    (live.stream_latest_mean_by_city, feed.MEAN_LINES_BY_CITY_SQL),
    (live.stream_readings_to_table, feed.PARSE_READINGS_VALID_SQL),
    (live.shipped_line_marker_stream, live.SHIPPED_LINE_MARKER_STREAM_SQL),
    (live.reports_to_folder, live.REPORTS_TO_FOLDER_SQL),
    (live.http_report_delivery, live.HTTP_REPORT_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql), rtol=1e-9)
