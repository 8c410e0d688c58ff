"""The seasonal decomposition on planted patterns, and against a fit to all days."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import numpy as np

from ledgerflow.operators.decomposition import seasonal_decomposition

START = _dt.date(2023, 3, 1)


def parts(spark, series):
    rows = [(entity, START + _dt.timedelta(days=i), Decimal(f"{net:.2f}")) for entity, nets in series.items() for i, net in enumerate(nets)]
    got = {}
    for r in seasonal_decomposition(spark.createDataFrame(rows, "entity_id long, date date, net decimal(18,2)")).collect():
        got.setdefault(r.entity_id, []).append(r)
    return {entity: sorted(rows, key=lambda r: r.date) for entity, rows in got.items()}


def test_planted_weekdays_are_recovered_and_short_series_left_out(spark):
    weekly = [100 + 10 * (START + _dt.timedelta(days=i)).weekday() for i in range(200)]
    got = parts(spark, {1: weekly, 2: weekly[:90]})
    assert set(got) == {1} and max(abs(r.remainder) for r in got[1]) < 1e-6
    assert np.allclose([r.weekday_effect for r in got[1][:7]], [10 * ((START + _dt.timedelta(days=i)).weekday() - 3) for i in range(7)])


def test_remainder_is_the_smallest_possible(spark):
    net = np.random.default_rng(2).normal(0, 100, 150).round(2)
    rows = parts(spark, {7: net})[7]
    trend = [net[max(0, min(i - 45, 150 - 91)) :][:91].mean() for i in range(150)]
    assert np.allclose([r.trend for r in rows], trend)
    dates = [r.date for r in rows]
    design = np.array([[d.weekday() == k for k in range(7)] + [d.day == k for k in range(1, 32)] for d in dates], float)
    left = net - trend
    fitted = design @ np.linalg.lstsq(design, left, rcond=None)[0]
    assert np.allclose([r.remainder for r in rows], left - fitted)
    assert abs(sum({r.date.weekday(): r.weekday_effect for r in rows}.values())) < 1e-9
