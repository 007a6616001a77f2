"""Event models: the one-pass unified table equals the union of the staging models; mart laws."""

import pytest
from pyspark.sql import functions as F


def test_trip_fact_month_read_prunes_to_one_month(spark, sf001):
    from lakegate.plans import taxi
    back = taxi.trip_fact_month_read(spark, sf001, month="2024-02")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan
    expect = taxi.trip_fact(spark, sf001).filter(F.date_format("pickup_datetime", "yyyy-MM") == "2024-02")
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
