"""Session helpers: statement date resolution and shuffle sizing."""

from __future__ import annotations

import datetime as _dt

from ledgerflow.session import DEFAULT_AS_OF, recommended_settings, resolve_as_of


def test_as_of_resolution(spark):
    assert resolve_as_of(spark, "2024-06-30") == _dt.date(2024, 6, 30)
    assert resolve_as_of(spark, _dt.datetime(2024, 6, 30, 12)) == _dt.date(2024, 6, 30)
    spark.conf.unset("spark.ledgerflow.asOf")
    assert resolve_as_of(spark) == DEFAULT_AS_OF
    spark.conf.set("spark.ledgerflow.asOf", "2024-03-31")
    try:
        assert resolve_as_of(spark) == _dt.date(2024, 3, 31)
    finally:
        spark.conf.unset("spark.ledgerflow.asOf")


def test_shuffle_partitions_follow_input_size():
    small = recommended_settings(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = recommended_settings(100 * (1 << 40))
    assert int(big["spark.sql.shuffle.partitions"]) == -(-3 * 100 * (1 << 40) // (256 << 20))
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"
