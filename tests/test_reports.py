import pytest

from quarry.plans import reports as r
from tests.compare import assert_same_rows

DAILY = ["lock_trend", "pool_efficiency", "transaction_volume", "cache_efficiency", "parallelism_workfiles",
         "logging_efficiency", "contention_summary", "thread_activity", "cpu_offload"]


@pytest.mark.parametrize("name", DAILY)
def test_daily_reports_match_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        n = assert_same_rows(getattr(r, name)(spark, root), root, getattr(r, name.upper() + "_SQL"))
        assert n > 0


@pytest.mark.parametrize("name", ["daily_counter_rollup", "counter_anomalies", "connection_type_cpu", "top_packages", "user_daily_usage",
                                  "hourly_activity"])
def test_other_reports_match_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        n = assert_same_rows(getattr(r, name)(spark, root), root, getattr(r, name.upper() + "_SQL"))
        assert n > 0


def test_repeated_intervals(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same_rows(r.repeated_stat_intervals(spark, root), root, r.REPEATED_STAT_INTERVALS_SQL) > 0
