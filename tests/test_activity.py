import datetime as dt
import random

import pytest
from quarry.plans import reports


def moment(seconds):
    return dt.datetime(2026, 3, 1, 22) + dt.timedelta(seconds=seconds)


def test_report_bounds_in_the_databases_own_form(spark, sf001):
    plain = reports.lock_trend(spark, sf001, start="2026-11-01 00:00:00", end="2026-11-16 23:59:59")
    own = reports.lock_trend(spark, sf001, start="2026-11-01-00.00.00", end="2026-11-16-23.59.59.000000")
    assert own.collect() == plain.collect() != []
