"""Liquidity: receivables and payables together, and the dashboard headline.

Per-ledger figures from different tables are combined by a union of narrow rows followed by one
aggregation, not by full outer joins: a ledger present on only one side keeps zeros for the other, and
the plan has a single shuffle with map-side combining.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import money, msum, weighted
from ledgerflow.operators import payables as P
from ledgerflow.operators import receivables as R
from ledgerflow.sources.conform import conformed_invoices, inflow_amount, is_open, outflow_amount, valid_transactions
from ledgerflow.sources.schemas import MONEY

# Share of open receivables expected to be collected within each horizon (days).
COLLECTION_SHARE = {7: "0.1", 30: "0.4", 60: "0.7", 90: "0.9"}


def _z():
    return F.lit(0).cast(MONEY)


def _open_balances(ar: DataFrame, ap: DataFrame) -> DataFrame:
    """One narrow row per valid invoice: ledger, open AR balance, open AP balance (0 when not open)."""
    def side(inv: DataFrame, ar_side: bool) -> DataFrame:
        c = conformed_invoices(inv)
        bal = F.when(is_open(), F.col("outstanding_amount")).otherwise(_z())
        return c.select(
            "entity_id",
            (bal if ar_side else _z()).alias("ar"),
            (_z() if ar_side else bal).alias("ap"),
        )

    return side(ar, True).unionByName(side(ap, False))


def working_capital(ar: DataFrame, ap: DataFrame) -> DataFrame:
    """Open receivables, open payables and their difference, per ledger with any valid invoice."""
    agg = _open_balances(ar, ap).groupBy("entity_id").agg(
        msum("ar").alias("total_receivables_outstanding"), msum("ap").alias("total_payables_outstanding")
    )
    return agg.withColumn(
        "net_working_capital",
        money(F.col("total_receivables_outstanding") - F.col("total_payables_outstanding")),
    )


def cash_flow_impact(
    ar: DataFrame, ap: DataFrame, as_of: _dt.date, shares: dict[int, str] = COLLECTION_SHARE, compat: bool = False
) -> DataFrame:
    """For each horizon: a share of open receivables collected, payables due by then, and the net.

    ``compat`` keeps the legacy rules: days until due one short and no 7-day payments."""
    ar_rows = conformed_invoices(ar).select(
        "entity_id", F.when(is_open(), F.col("outstanding_amount")).otherwise(_z()).alias("ar"),
        F.lit(None).cast("int").alias("u"), _z().alias("ap"),
    )
    ap_rows = conformed_invoices(ap).select(
        "entity_id", _z().alias("ar"), P.days_until_due(as_of, compat).alias("u"),
        F.when(is_open(), F.col("outstanding_amount")).otherwise(_z()).alias("ap"),
    )
    rows = ar_rows.unionByName(ap_rows)
    aggs = [msum("ar").alias("_r")]
    for n in shares:
        due = F.lit(False) if compat and n == 7 else F.col("u") <= n
        aggs.append(msum(F.when(due, F.col("ap"))).alias(f"_p{n}"))
    per = rows.groupBy("entity_id").agg(*aggs)
    horizons = F.array(
        *[F.struct(F.lit(n).alias("h"), F.lit(shares[n]).cast("decimal(5,4)").alias("s"), F.col(f"_p{n}").alias("p")) for n in shares]
    )
    out = per.select("entity_id", "_r", F.explode(horizons).alias("_h"))
    out = out.select(
        "entity_id",
        F.col("_h.h").cast("int").alias("horizon_days"),
        weighted(F.col("_r"), F.col("_h.s")).alias("expected_collections"),
        F.col("_h.p").alias("expected_payments"),
    )
    return out.withColumn("net_cash_flow", money(F.col("expected_collections") - F.col("expected_payments")))


def key_metrics(
    tx: DataFrame, ar: DataFrame, ap: DataFrame, as_of: _dt.date, days: int = 30, compat: bool = False
) -> DataFrame:
    """Last ``days`` days' inflow, outflow and net with its sign, and open receivable and payable balances.
    ``compat`` leaves the window open after ``as_of``, as the legacy dashboard did."""
    flows = valid_transactions(tx, as_of, days=days, open_end=compat).select(
        "entity_id",
        F.coalesce(inflow_amount(), _z()).alias("i"),
        F.coalesce(outflow_amount(), _z()).alias("o"),
        _z().alias("ar"),
        _z().alias("ap"),
    )

    def open_side(inv: DataFrame, ar_side: bool) -> DataFrame:
        c = conformed_invoices(inv).where(is_open())
        return c.select(
            "entity_id", _z().alias("i"), _z().alias("o"),
            (F.col("outstanding_amount") if ar_side else _z()).alias("ar"),
            (_z() if ar_side else F.col("outstanding_amount")).alias("ap"),
        )

    rows = flows.unionByName(open_side(ar, True)).unionByName(open_side(ap, False))
    agg = rows.groupBy("entity_id").agg(
        msum("i").alias("inflows_30d"),
        msum("o").alias("outflows_30d"),
        msum("ar").alias("open_receivables"),
        msum("ap").alias("open_payables"),
    )
    net = money(F.col("inflows_30d") - F.col("outflows_30d"))
    return agg.select(
        "entity_id",
        "inflows_30d",
        "outflows_30d",
        net.alias("net_30d"),
        F.when(net >= 0, "Positive").otherwise("Negative").alias("net_status"),
        "open_receivables",
        "open_payables",
    )


def ar_ap_calendar(ar: DataFrame, customers: DataFrame, ap: DataFrame, as_of: _dt.date) -> DataFrame:
    """Weekly expected collections (inflows) and scheduled payments (outflows) in one table of dated flows."""
    coll = R.collections_weekly(R.collection_predictions(ar, customers, as_of)).select(
        "entity_id",
        F.col("week_start").alias("date"),
        F.lit("inflow").alias("flow_type"),
        F.lit("receivables_collection").alias("category"),
        F.col("expected_amount").alias("amount"),
    )
    pay = P.payments_weekly(P.scheduled_payments(ap, as_of)).select(
        "entity_id",
        F.col("week_start").alias("date"),
        F.lit("outflow").alias("flow_type"),
        F.lit("payables_payment").alias("category"),
        "amount",
    )
    return coll.unionByName(pay)
