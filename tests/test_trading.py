"""Trading-database jobs against DuckDB statements of the same results, on regular and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from table_results import compare_with_sql, data_dir

from quarry.plans import trading

# Top-k results whose ties at the cut are open are compared only where the data has no such tie.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(trading.TRADING_SQL))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    compare_with_sql(getattr(trading, f"{name}_job")(spark, d), d, trading.TRADING_SQL[name])


def test_daily_values_are_not_shuffled_per_day(spark, capsys):
    """Positions travel once each to their portfolio; only there are they spread over the dates."""
    day = dt.datetime(2024, 1, 5, 12)
    trades = spark.createDataFrame([(1, 7, "AAA", "BUY", 3, 2.0, day)], "transaction_id long, portfolio_id long, stock_symbol string, transaction_type string, shares int, price_per_share double, transaction_date timestamp")
    prices = spark.createDataFrame([("AAA", dt.date(2024, 1, d), 10.0 * d, day) for d in (2, 8, 9)], "stock_symbol string, date date, close_price double, fetched_at timestamp")
    values = trading.portfolio_daily_value(trades, spark.createDataFrame([(7,)], "portfolio_id long"), prices)
    capsys.readouterr()
    values.explain()
    after_spreading, *before = capsys.readouterr().out.split("Generate")
    assert before and "Exchange hashpartitioning" not in after_spreading
    assert sorted(values.collect()) == [(7, dt.date(2024, 1, 8), 240.0, 0), (7, dt.date(2024, 1, 9), 270.0, 0)]
