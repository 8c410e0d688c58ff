"""The incremental transaction ingest over landed batches with restarts in between."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerflow.sources.schemas import CASH_TRANSACTIONS
from ledgerflow.sources.sinks import append_transactions, conformed_table, ledger_overwrite, quarantined_rows
from ledgerflow.streaming import ingest

TABLE = "cash_transactions"


def row(i, kind="inflow", description="memo", at=_dt.datetime(2024, 5, 1, 9, 0)):
    # Made-up transactions for the test.
    return (i, 1, _dt.date(2024, 4, 30), description, "Sales", None, Decimal("10.00"), kind, None, None, None, None, at)


@pytest.fixture
def folders():
    run = tempfile.mkdtemp(prefix="ledgerflow-ingest-test-")
    return [os.path.join(run, n) for n in ("landing", "tables", "checkpoint")]


def land(spark, landing, name, rows):
    spark.createDataFrame(rows, CASH_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(landing, name))


def run_ingest(spark, landing, tables, checkpoint):
    stream = ingest.transaction_stream(spark, os.path.join(landing, "*"), files_per_batch=1)
    ingest.start_ingest(stream, tables, checkpoint).awaitTermination()


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_ingest_keeps_late_rows_drops_repeats_and_resumes(spark, folders):
    landing, tables, checkpoint = folders
    later, early = _dt.datetime(2024, 5, 9, 15, 0), _dt.datetime(2024, 5, 4, 8, 0)
    batches = [
        [row(1), row(1), row(2), row(3, kind="transfer")],
        [row(2), row(4, at=later), row(5, description=None, at=later)],
        # First delivered five days after newer rows, and a repeat from two batches ago.
        [row(6, at=early), row(1), row(4, at=later), row(3, kind="transfer")],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, f"batch-{i}", rows)
        run_ingest(spark, landing, tables, checkpoint)
    kept = conformed_table(spark, tables, TABLE)
    assert ids(kept) == [1, 2, 4, 6]
    assert kept.columns == CASH_TRANSACTIONS.fieldNames()
    assert all(r["is_recurring"] is False for r in kept.collect())
    assert {r["id"]: r["broken_rule"] for r in quarantined_rows(spark, tables, TABLE).collect()} == {3: "enum:transaction_type", 5: "not_null:description"}
    # Another start with nothing new adds nothing.
    run_ingest(spark, landing, tables, checkpoint)
    assert ids(conformed_table(spark, tables, TABLE)) == [1, 2, 4, 6]


def test_ingest_extends_a_loaded_table_and_repeats_a_stopped_batch(spark, folders, monkeypatch):
    landing, tables, checkpoint = folders
    ledger_overwrite(spark.createDataFrame([row(1), row(2)], CASH_TRANSACTIONS), tables, TABLE)
    land(spark, landing, "batch-0", [row(2), row(7)])

    def stopped_after_writing(batch, root):
        append_transactions(batch, root)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "append_transactions", stopped_after_writing)
        with pytest.raises(Exception, match="stopped"):
            run_ingest(spark, landing, tables, checkpoint)
    run_ingest(spark, landing, tables, checkpoint)
    assert ids(conformed_table(spark, tables, TABLE)) == [1, 2, 7]


def test_daily_flows_follow_late_rows_and_ignore_repeats(spark, folders):
    from ledgerflow.streaming.daily import current_daily_flows, start_daily_flows

    landing, tables, checkpoint = folders

    def other(i, kind, date):
        return (*row(i, kind)[:2], date, *row(i, kind)[3:])

    first, second = _dt.date(2024, 4, 1), _dt.date(2024, 4, 2)
    batches = [
        [other(1, "inflow", first), other(1, "inflow", first), other(2, "outflow", second)],
        [other(3, "transfer", first), other(2, "outflow", second)],
        # A repeat from the first batch, a late row and a second row of a known day.
        [other(1, "inflow", first), other(4, "outflow", first), other(5, "outflow", second)],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, f"batch-{i}", rows)
        stream = ingest.transaction_stream(spark, os.path.join(landing, "*"), files_per_batch=1)
        start_daily_flows(stream, tables, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in current_daily_flows(spark, tables).collect())
    assert got == [(1, first, 10, 10, 2, 0), (1, second, 0, 20, 2, -20)]
