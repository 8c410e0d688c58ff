"""Loading and publishing: the load counts and their law, the published conformed and quarantined rows,
reruns, and the rule-violation counts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import jobs, reports
from ledgerflow.session import output_dir
from ledgerflow.sources.sinks import conformed_table, quarantined_rows
from ledgerflow.sources.schemas import LEDGER_TABLES

from .conftest import data_root, duck


@pytest.fixture(scope="module")
def loaded(spark):
    root = os.path.join(output_dir(spark), f"load-{uuid.uuid4().hex}")
    path = f"{data_root()}/odd"
    stats = {r["table_name"]: r for r in reports.ledger_load(spark, path, root).collect()}
    return root, path, stats


def test_counts_and_law(loaded):
    root, path, stats = loaded
    assert set(stats) == set(LEDGER_TABLES)
    con = duck(path)
    for table, r in stats.items():
        assert r["rows_read"] == r["repeats_dropped"] + r["rows_quarantined"] + r["rows_kept"]
        assert r["rows_read"] == con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
    distinct_ids = con.sql("SELECT count(DISTINCT id) FROM cash_transactions").fetchall()[0][0]
    assert stats["cash_transactions"]["repeats_dropped"] == stats["cash_transactions"]["rows_read"] - distinct_ids
    bad_ar = con.sql(
        "SELECT count(*) FROM accounts_receivable WHERE coalesce(status, 'outstanding') NOT IN ('outstanding','partial','paid','overdue')"
    ).fetchall()[0][0]
    assert stats["accounts_receivable"]["rows_quarantined"] == bad_ar


def test_published_tables(spark, loaded):
    root, path, stats = loaded
    kept = conformed_table(spark, root, "cash_transactions")
    want = jobs.transactions_range(spark, path)
    assert kept.count() == stats["cash_transactions"]["rows_kept"]
    assert kept.select(*want.columns).exceptAll(want).count() == 0
    quarantine = quarantined_rows(spark, root, "cash_transactions")
    assert quarantine.count() == stats["cash_transactions"]["rows_quarantined"]
    assert quarantine.where(F.col("broken_rule").isNull()).count() == 0
    customers = conformed_table(spark, root, "customers")
    assert customers.where(F.col("payment_history_score").isNull()).count() == 0


def test_rerun_gives_the_same_tables(spark, loaded):
    root, path, _ = loaded
    before = conformed_table(spark, root, "accounts_payable")
    reports.ledger_load(spark, path, root).collect()
    after = conformed_table(spark, root, "accounts_payable")
    assert before.count() == after.count()
    assert after.exceptAll(before).count() == 0


def test_overwrite_round_trip(spark):
    root = os.path.join(output_dir(spark), f"overwrite-{uuid.uuid4().hex}")
    path = f"{data_root()}/sf0.001"
    got = reports.ledger_overwrite(spark, path, "vendor_accounts", root)
    raw = spark.read.parquet(f"{path}/vendor_accounts.parquet")
    assert got.count() == raw.where(F.col("category").isNotNull()).count()
    assert got.where(F.col("payment_terms").isNull() | F.col("average_monthly_spend").isNull()).count() == 0


def test_violations_cover_every_rule(spark):
    rows = jobs.ledger_violations(spark, f"{data_root()}/odd").collect()
    assert len(rows) == 27
    assert {r["rule"] for r in rows} == {"not_null", "enum", "unique"}
    assert all(r["violations"] >= 0 for r in rows)


def test_conformed_table_needs_no_second_cleaning(spark, loaded):
    import datetime as _dt

    from ledgerflow.operators import history as H

    root, path, _ = loaded
    as_of = _dt.date(2024, 12, 31)
    raw = spark.read.schema(conformed_table(spark, root, "cash_transactions").schema).parquet(f"{path}/cash_transactions.parquet")
    kept = conformed_table(spark, root, "cash_transactions")
    from .compare import assert_same_rows

    for op in (H.summary_stats, H.category_stats, H.weekly_flows):
        want = op(raw, as_of)
        assert_same_rows(op(kept, as_of, valid=True), [tuple(r) for r in want.collect()], want.columns)
    plan = H.summary_stats(kept, as_of, valid=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
