"""The daily run: a rerun on the same store, from a new store object, changes nothing."""

import datetime as dt
import os

import pytest
from fleetwh.plans.facts import fact_payments_load, fact_waybills_load


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from fleetwh.plans.facts import fact_rides_load

    folder = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, fact_rides_load(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, fact_rides_load(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many
