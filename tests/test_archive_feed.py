"""Archive, feed and partial-mean jobs against the same results stated in SQL."""

import pytest

from airseries.plans import archive, feed, partials
from support import assert_same, duck

CASES = [
    (archive.mean_pm_global, archive.MEAN_PM_GLOBAL_SQL),
    (archive.mean_pm_by_city, archive.MEAN_PM_BY_CITY_SQL),
    (archive.daily_partials_from_readings, archive.DAILY_PARTIALS_FROM_READINGS_SQL),
    (archive.running_mean_by_city, archive.RUNNING_MEAN_BY_CITY_SQL),
    (archive.reading_report_archive, archive.READING_REPORT_ARCHIVE_SQL),
    (archive.reading_report_archive_by_city, archive.READING_REPORT_ARCHIVE_BY_CITY_SQL),
    (archive.index_readings_series, archive.INDEX_READINGS_SERIES_SQL),
    (feed.parse_readings_valid, feed.PARSE_READINGS_VALID_SQL),
    (feed.parse_readings_rejected, feed.PARSE_READINGS_REJECTED_SQL),
    (feed.batch_line_counts, feed.BATCH_LINE_COUNTS_SQL),
    (feed.mean_lines_by_city, feed.MEAN_LINES_BY_CITY_SQL),
    (feed.feed_daily_partials, feed.FEED_DAILY_PARTIALS_SQL),
    (feed.reading_report_batch, feed.READING_REPORT_BATCH_SQL),
    (partials.merge_means_by_city, partials.MERGE_MEANS_BY_CITY_SQL),
    (partials.merge_means_global, partials.MERGE_MEANS_GLOBAL_SQL),
    (partials.merge_means_by_city_day, partials.MERGE_MEANS_BY_CITY_DAY_SQL),
    (partials.merge_means_by_day, partials.MERGE_MEANS_BY_DAY_SQL),
    (partials.upsert_daily_partials, partials.UPSERT_DAILY_PARTIALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql), rtol=1e-9)
