"""Loading the trading database, and realized gains against a first-in-first-out queue in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest
from table_results import assert_same_rows, compare_with_sql, data_dir, rows_of

from quarry.plans.brokerage import LOAD_TRADING_DATABASE_SQL, load_trading_database, load_trading_database_job, realized_gains, realized_gains_job
from quarry.session import scratch_path
from quarry.tables import read_table


def queue_gains(trades, portfolios):
    known, holdings, out = set(portfolios), defaultdict(deque), []
    for portfolio, symbol, _, number, kind, shares, price in sorted(trades, key=lambda t: (t[2], t[3])):
        if portfolio not in known or symbol is None or len(symbol) > 10 or kind not in ("BUY", "SELL") or (shares or 1) <= 0 or (price is not None and price <= 0):
            continue
        shares, price = shares or 0, None if price is None else Decimal(str(price))
        lots = holdings[portfolio, symbol]
        if kind == "BUY":
            lots.append([shares, price])
            continue
        left, costs = shares, []
        while left and lots:
            n = min(left, lots[0][0])
            if n:
                costs.append(None if lots[0][1] is None else n * lots[0][1])
            left, lots[0][0] = left - n, lots[0][0] - n
            if not lots[0][0]:
                lots.popleft()
        matched = shares - left
        proceeds = Decimal(0) if not matched else None if price is None else matched * price
        cost = None if None in costs else sum(costs, Decimal(0))
        gain = None if None in (proceeds, cost) else (proceeds - cost).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out.append((number, portfolio, symbol, matched, left, *(None if v is None else float(v) for v in (proceeds, cost, gain))))
    return out


def taken(df):
    return [tuple(r) for r in df.select("portfolio_id", "stock_symbol", "transaction_date", "transaction_id", "transaction_type", "shares", "price_per_share").collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_gains_equal_a_queue(spark, folder):
    trades, portfolios = (read_table(spark, data_dir(folder), name) for name in ("stock_transactions", "portfolios"))
    expected = queue_gains(taken(trades), [r[0] for r in portfolios.select("portfolio_id").collect()])
    assert sum(r[3] > 0 for r in expected) > 10 or folder == "odd"
    assert_same_rows(rows_of(realized_gains_job(spark, data_dir(folder))), expected)


def test_gains_of_one_busy_holding(spark):
    import random

    pick = random.Random(3)
    rows = [(1, "A", f"2024-01-{pick.randint(1, 28):02}", i, pick.choice(["BUY", "SELL"]), pick.randint(1, 40), pick.choice([None, *[1.005, 2.5, 3.33] * 9])) for i in range(800)]
    trades = spark.createDataFrame(rows, "portfolio_id long, stock_symbol string, transaction_date string, transaction_id long, transaction_type string, shares int, price_per_share double")
    portfolios = spark.createDataFrame([(1,), (1,)], "portfolio_id long")
    assert_same_rows(rows_of(realized_gains(trades, portfolios)), queue_gains(rows, [1]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rejected_rows_equal_sql(spark, folder):
    compare_with_sql(load_trading_database_job(spark, data_dir(folder)), data_dir(folder), LOAD_TRADING_DATABASE_SQL)


def test_rejections_pass_on_to_children(spark):
    investors = spark.createDataFrame([(1, "n" * 101, "a", "X"), (2, "B", "a", None), (3, "C", "a", "X"), (4, "D", None, "X"), (5, "E", None, "c" * 51)], "investor_id long, name string, email string, country string")
    portfolios = spark.createDataFrame([(10, 1, "p"), (20, 2, "p"), (30, None, "p" * 101)], "portfolio_id long, investor_id long, portfolio_name string")
    trades = spark.createDataFrame([(100, 10, "A", "BUY", 1, 1.0), (200, 20, "A", None, 1, None), (300, 20, "A" * 11, "buy", 0, -1.0)], "transaction_id long, portfolio_id long, stock_symbol string, transaction_type string, shares int, price_per_share double")
    for _ in range(2):
        root = scratch_path(spark, "trading_database_test")
        found = load_trading_database(investors, portfolios, trades, root)
        assert sorted((r.table_name, r.row_id, r.broken_rules) for r in found.collect()) == [
            ("investors", 1, ["name_length"]), ("investors", 3, ["email_unique"]), ("investors", 5, ["country_length"]),
            ("portfolios", 10, ["investor_exists"]), ("portfolios", 30, ["name_length", "investor_exists"]),
            ("stock_transactions", 100, ["portfolio_exists"]), ("stock_transactions", 300, ["symbol_length", "type_check", "shares_check", "price_check"]),
        ]
        assert spark.read.parquet(f"{root}/stock_transactions/part=stored").count() == 1
