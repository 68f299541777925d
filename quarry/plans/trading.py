"""Jobs over the investment-trading database: investors, portfolios, trades, daily prices
and market indices. Each ``*_job(spark, data_dir)`` returns one result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.aggregates import (
    box_stats,
    correlations,
    dense_period_counts,
    describe_numeric,
    global_summary,
    histogram,
    major_group_means,
)
from quarry.operators.cleaning import bucketize, drop_where, trim_outliers
from quarry.operators.quality import check_constraints
from quarry.operators.relational import cascade_delete, find_orphans, join_dimensions, rows_of_top_groups
from quarry.operators.windows import assign_surrogate_keys, rebase_to_100, resample_ffill, rolling_mean
from quarry.session import scratch_path
from quarry.sources.files import insert_ignore_into
from quarry.tables import read_table

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]
PRICE_KEYS = ["stock_symbol", "date"]


def _t(spark, data_dir, name) -> DataFrame:
    return read_table(spark, data_dir, name)


def trim_trade_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    kept = trim_outliers(trades, {"price_per_share": (1, 5000), "shares": (1, 100000)})
    return kept.select("transaction_id", "price_per_share", "shares")


def drop_large_trades_job(spark: SparkSession, data_dir: str, cap: float = 1000) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    return drop_where(trades, F.col("price_per_share") > cap).select("transaction_id", "price_per_share")


def impute_close_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _t(spark, data_dir, "stock_prices")
    mean_close = prices.select(F.avg("close_price")).scalar()
    return prices.select(
        "stock_symbol",
        "date",
        "fetched_at",
        F.coalesce(F.col("close_price"), mean_close, F.lit(0.0)).alias("close_filled"),
        F.col("close_price").isNull().alias("was_missing"),
    )


# Share-count bands: (lowest, highest, label) with inclusive bounds on whole shares.
SIZE_BANDS = [(None, 9, "odd_lot"), (10, 99, "round_lot"), (100, 999, "large"), (1000, None, "block")]


def bucketize_trade_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    return trades.select("transaction_id", "shares", bucketize("shares", SIZE_BANDS).alias("size_band"))


def trade_rules():
    """The column rules of the trades table, in check order."""
    return [
        ("portfolio_not_null", F.col("portfolio_id").isNotNull()),
        ("symbol_not_null", F.col("stock_symbol").isNotNull()),
        ("symbol_length", F.length("stock_symbol") <= 10),
        ("type_check", F.col("transaction_type").isin("BUY", "SELL")),
        ("shares_check", F.col("shares") > 0),
        ("price_check", F.col("price_per_share") > 0),
    ]


def trade_constraint_violations(trades: DataFrame) -> DataFrame:
    return check_constraints(trades, trade_rules(), ["transaction_id"])


def quarantine_trades(trades: DataFrame, root: str) -> tuple[str, str]:
    """Write loadable trades and breaking trades (with their rule names) to two folders."""
    flagged = trades.withColumn(
        "broken_rules",
        F.array_compact(F.array(*[F.when(~F.coalesce(c, F.lit(True)), F.lit(n)) for n, c in trade_rules()])),
    )
    good, bad = f"{root}/loadable", f"{root}/quarantine"
    flagged.filter(F.size("broken_rules") == 0).drop("broken_rules").write.mode("overwrite").parquet(good)
    flagged.filter(F.size("broken_rules") > 0).write.mode("overwrite").parquet(bad)
    return good, bad


def trade_constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "trades")
    _, bad = quarantine_trades(_t(spark, data_dir, "stock_transactions"), root)
    return spark.read.parquet(bad).select("transaction_id", "broken_rules")


def enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    portfolios = _t(spark, data_dir, "portfolios").select("portfolio_id", "investor_id", "portfolio_name")
    investors = _t(spark, data_dir, "investors").select("investor_id", F.col("name").alias("investor_name"), "country")
    return join_dimensions(trades, [(portfolios, "portfolio_id"), (investors, "investor_id")])


def join_trade_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_trades(spark, data_dir).select(
        "transaction_id",
        "stock_symbol",
        "transaction_type",
        "shares",
        "price_per_share",
        "transaction_date",
        "portfolio_name",
        "investor_id",
        "investor_name",
        "country",
    )


def top_portfolios_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top investor and portfolio name pairs by gross traded value (BUY and SELL both add)."""
    value = F.col("shares") * F.col("price_per_share")
    grouped = enriched_trades(spark, data_dir).groupBy("investor_name", "portfolio_name").agg(F.sum(value).alias("gross_traded_value"))
    return grouped.filter(F.col("gross_traded_value").isNotNull()).orderBy(F.desc("gross_traded_value"), "investor_name", "portfolio_name").limit(k)


def stored_prices(prices: DataFrame) -> DataFrame:
    """What an insert-ignore load keeps: the earliest fetched row per symbol and date."""
    from quarry.operators.windows import keep_best_per_key

    return keep_best_per_key(prices, PRICE_KEYS, [("fetched_at", True)])


def load_stock_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched prices twice into an empty store; the second load adds nothing."""
    prices = _t(spark, data_dir, "stock_prices")
    store = scratch_path(spark, "price_store")
    insert_ignore_into(spark, store, prices, PRICE_KEYS, [("fetched_at", True)])
    insert_ignore_into(spark, store, prices, PRICE_KEYS, [("fetched_at", True)])
    return spark.read.parquet(store).select(*PRICE_KEYS, *PRICE_COLUMNS)


def price_series(closes: DataFrame, days: DataFrame, n_days: int) -> DataFrame:
    """Per symbol an array with the latest known close on each of the numbered ``days``, null before the first."""
    in_turn = Window.partitionBy("stock_symbol").orderBy("turn")
    runs = closes.join(F.broadcast(days), "date").withColumn("n", F.lead("turn", 1, n_days + 1).over(in_turn) - F.col("turn"))
    runs = runs.select("stock_symbol", F.struct("turn", F.expr("array_repeat(close_price, n)").alias("closes")).alias("run"))
    known = runs.groupBy("stock_symbol").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    unknown = F.expr("array_repeat(cast(null as double), runs[0].turn - 1)")
    return known.select("stock_symbol", F.concat(unknown, F.flatten("runs.closes")).alias("closes"))


def portfolio_daily_value(trades: DataFrame, portfolios: DataFrame, prices: DataFrame) -> DataFrame:
    """Value of each portfolio at every date with prices, from its first trade on.

    A position is the sum of all shares bought less those sold up to the end of a day, and its
    price the latest known close. Trades that break a rule of the trading database or name an
    unknown portfolio don't count. Positions without any price yet are counted, not valued.

    A position takes the closes of all dates that it is held for along as one array. It is only
    spread over these dates where all positions of its portfolio are, so no row per date is shuffled.
    """
    spark = trades.sparkSession
    first_stored = stored_prices(prices)
    dates = sorted(r[0] for r in first_stored.where("date is not null").select("date").distinct().collect())
    n_days = len(dates)
    days = spark.createDataFrame([(day, turn) for turn, day in enumerate(dates, 1)], "date date, turn int")
    series = price_series(first_stored.where("close_price is not null").select("stock_symbol", "date", "close_price"), days, n_days)

    allowed = F.lit(True)
    for _, rule in trade_rules():
        allowed = allowed & F.coalesce(rule, F.lit(True))
    counted = trades.where(allowed).join(portfolios.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
    signed = F.when(F.col("transaction_type") == "SELL", -F.col("shares").cast("long")).otherwise(F.col("shares").cast("long"))
    moved = counted.groupBy("portfolio_id", "stock_symbol", F.to_date("transaction_date").alias("traded")).agg(F.sum(signed).alias("moved"))
    # a trade shows on the first date with prices that is not before it
    gaps = [(after + dt.timedelta(days=1), day, turn) for turn, (after, day) in enumerate(zip(dates, dates[1:]), 2)]
    shows = spark.createDataFrame(gaps, "since date, until date, turn int").select(F.explode(F.sequence("since", "until")).alias("traded"), "turn")
    turn = F.when(F.col("traded") <= F.lit(dates[0] if dates else None), 1).when(F.col("traded") > F.lit(dates[-1] if dates else None), n_days + 1)
    moved = moved.join(F.broadcast(shows), "traded", "left").withColumn("turn", F.coalesce("turn", turn))

    in_turn = Window.partitionBy("portfolio_id", "stock_symbol").orderBy("traded")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = moved.select("portfolio_id", "stock_symbol", "turn", F.sum("moved").over(so_far).alias("position"), (F.lead("turn", 1, n_days + 1).over(in_turn) - F.col("turn")).alias("n"))
    # merged by symbol, equal closes lie side by side and take little room in the shuffle that follows
    held = positions.where("n > 0").join(series.hint("merge"), "stock_symbol", "left")
    closes = F.coalesce(F.slice("closes", F.col("turn"), F.col("n")), F.expr("array_repeat(cast(null as double), n)"))
    held = held.select("portfolio_id", "turn", "position", closes.alias("closes")).repartition("portfolio_id")
    by_day = held.select("portfolio_id", "position", "turn", F.posexplode("closes").alias("later", "close_price"))
    valued = by_day.groupBy("portfolio_id", (F.col("turn") + F.col("later")).alias("turn")).agg(
        F.coalesce(F.sum(F.col("position") * F.col("close_price")), F.lit(0.0)).alias("market_value"),
        F.count_if(F.col("close_price").isNull() & (F.col("position") != 0)).alias("unpriced_symbols"),
    )
    return valued.join(F.broadcast(days), "turn").select("portfolio_id", "date", "market_value", "unpriced_symbols")


def portfolio_daily_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_daily_value(*(_t(spark, data_dir, name) for name in ("stock_transactions", "portfolios", "stock_prices")))


def top_volume_symbol_prices_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    prices = stored_prices(_t(spark, data_dir, "stock_prices"))
    top = rows_of_top_groups(prices, "stock_symbol", F.sum("volume"), k)
    return top.select("date", "stock_symbol", "close_price")


def performance_vs_benchmark_job(spark: SparkSession, data_dir: str, k: int = 5, index_id: str = "IDX_BRD") -> DataFrame:
    """Top symbols by best one-day traded value and one index, each rebased to 100, on common dates."""
    prices = stored_prices(_t(spark, data_dir, "stock_prices"))
    top = rows_of_top_groups(prices, "stock_symbol", F.max(F.col("close_price") * F.col("volume")), k)
    symbols = rebase_to_100(top.select("stock_symbol", "date", "close_price"), "stock_symbol", "date", "close_price", "normalized_price")
    index = _t(spark, data_dir, "market_indices").filter(F.col("index_id") == index_id)
    index = rebase_to_100(index.select("index_id", "date", "closing_value"), "index_id", "date", "closing_value", "normalized_index")
    joined = symbols.join(index.select("date", "closing_value", "normalized_index"), "date", "inner")
    return joined.select("date", "stock_symbol", "close_price", "normalized_price", "closing_value", "normalized_index")


def cascade_delete_investors_job(spark: SparkSession, data_dir: str, country: str = "Ostmark") -> DataFrame:
    """Delete one country's investors with their portfolios and trades; write what remains."""
    investors = _t(spark, data_dir, "investors")
    portfolios = _t(spark, data_dir, "portfolios")
    trades = _t(spark, data_dir, "stock_transactions")
    _, deleted, remaining = cascade_delete(
        investors,
        [(portfolios, "investor_id", "investor_id"), (trades, "portfolio_id", "portfolio_id")],
        F.col("country") == country,
    )
    names = ["investors", "portfolios", "stock_transactions"]
    root = scratch_path(spark, "cascade_delete")
    parts = []
    for name, dead, alive in zip(names, deleted, remaining):
        alive.write.mode("overwrite").parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        parts.append(
            dead.select(F.count(F.lit(1)).alias("deleted")).select(
                F.lit(name).alias("table_name"), "deleted", stored.select(F.count(F.lit(1))).scalar().alias("remaining")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions").select("transaction_id", "transaction_date")
    return assign_surrogate_keys(trades, ["transaction_date", "transaction_id"], "seq").select("transaction_id", "seq")


def daily_indices(indices: DataFrame) -> DataFrame:
    return resample_ffill(indices.select("index_id", "date", "index_name", "closing_value"), "index_id", "date", ["index_name", "closing_value"])


def index_daily_ffill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_indices(_t(spark, data_dir, "market_indices")).select("index_id", "date", "index_name", "closing_value", "is_filled")


def index_rolling_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    indices = _t(spark, data_dir, "market_indices").select("index_id", "date", "closing_value")
    return rolling_mean(indices, "index_id", "date", "closing_value", [7, 30]).select("index_id", "date", "closing_value", "mean_7", "mean_30")


def smoothed_index_series_job(spark: SparkSession, data_dir: str, base: str = "IDX_BRD", other: str = "IDX_TEC") -> DataFrame:
    """One index filled to every day with its 7-day trailing mean, beside another index's filled value."""
    daily = daily_indices(_t(spark, data_dir, "market_indices").filter(F.col("index_id").isin(base, other)))
    b = rolling_mean(daily.filter(F.col("index_id") == base), "index_id", "date", "closing_value", [7])
    o = daily.filter(F.col("index_id") == other).select("date", F.col("closing_value").alias("other_value"))
    return b.select("date", F.col("closing_value").alias("value"), "mean_7").join(o, "date", "left")


def describe_trade_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    return describe_numeric(trades, ["price_per_share", "shares"], "transaction_type")


def price_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations(_t(spark, data_dir, "stock_prices"), PRICE_COLUMNS)


def global_trade_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    p, s = F.col("price_per_share"), F.col("shares")
    return global_summary(
        trades,
        {
            "min_price": F.min(p),
            "max_price": F.max(p),
            "avg_price": F.avg(p),
            "min_shares": F.min(s),
            "max_shares": F.max(s),
            "avg_shares": F.avg(s),
        },
    )


def major_symbol_means_job(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions").select("stock_symbol", F.col("price_per_share").alias("price"), "shares")
    out = major_group_means(trades, "stock_symbol", ["price", "shares"], min_share)
    return out.select("stock_symbol", F.col("rows").alias("trades"), "share", "mean_price", "mean_shares")


def trade_price_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_t(spark, data_dir, "stock_transactions"), "price_per_share", "transaction_type")


def trade_price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_t(spark, data_dir, "stock_transactions"), "price_per_share", 10, "transaction_type")


def orphan_portfolio_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir, "stock_transactions")
    portfolios = _t(spark, data_dir, "portfolios")
    investors = _t(spark, data_dir, "investors")
    t = find_orphans(trades, portfolios, "portfolio_id").select(
        F.lit("trade").alias("kind"), F.col("transaction_id").alias("child_id"), F.col("portfolio_id").alias("missing_id")
    )
    p = find_orphans(portfolios, investors, "investor_id").select(
        F.lit("portfolio").alias("kind"), F.col("portfolio_id").alias("child_id"), F.col("investor_id").alias("missing_id")
    )
    return t.unionByName(p)


def investors_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    investors = _t(spark, data_dir, "investors")
    return dense_period_counts(investors, F.year("created_at"), "year", "n")


def symbols_with_price_and_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    traded = _t(spark, data_dir, "stock_transactions").select("stock_symbol").distinct()
    priced = _t(spark, data_dir, "stock_prices").select("stock_symbol").distinct().withColumn("has_prices", F.lit(True))
    out = traded.join(priced, "stock_symbol", "left")
    return out.select("stock_symbol", F.coalesce("has_prices", F.lit(False)).alias("has_prices"))


# ---------------------------------------------------------------- DuckDB statements of the results, for tests

STORED_PRICES_SQL = """
SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY stock_symbol, date ORDER BY fetched_at) = 1
"""

TRIM_TRADE_OUTLIERS_SQL = """
SELECT transaction_id, price_per_share, shares FROM stock_transactions
WHERE price_per_share BETWEEN 1 AND 5000 AND shares BETWEEN 1 AND 100000
"""

DROP_LARGE_TRADES_SQL = """
SELECT transaction_id, price_per_share FROM stock_transactions WHERE NOT coalesce(price_per_share > 1000, false)
"""

IMPUTE_CLOSE_PRICES_SQL = """
SELECT stock_symbol, date, fetched_at,
  coalesce(close_price, (SELECT avg(close_price) FROM stock_prices), 0.0) AS close_filled,
  close_price IS NULL AS was_missing
FROM stock_prices
"""

BUCKETIZE_TRADE_SHARES_SQL = """
SELECT transaction_id, shares,
  CASE WHEN shares < 10 THEN 'odd_lot' WHEN shares BETWEEN 10 AND 99 THEN 'round_lot'
       WHEN shares BETWEEN 100 AND 999 THEN 'large' WHEN shares >= 1000 THEN 'block' END AS size_band
FROM stock_transactions
"""

TRADE_CONSTRAINT_VIOLATIONS_SQL = """
WITH r AS (
  SELECT transaction_id, list_filter([
    CASE WHEN portfolio_id IS NULL THEN 'portfolio_not_null' END,
    CASE WHEN stock_symbol IS NULL THEN 'symbol_not_null' END,
    CASE WHEN NOT coalesce(length(stock_symbol) <= 10, true) THEN 'symbol_length' END,
    CASE WHEN NOT coalesce(transaction_type IN ('BUY', 'SELL'), true) THEN 'type_check' END,
    CASE WHEN NOT coalesce(shares > 0, true) THEN 'shares_check' END,
    CASE WHEN NOT coalesce(price_per_share > 0, true) THEN 'price_check' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM stock_transactions)
SELECT * FROM r WHERE len(broken_rules) > 0
"""

JOIN_TRADE_DIMENSIONS_SQL = """
SELECT t.transaction_id, t.stock_symbol, t.transaction_type, t.shares, t.price_per_share, t.transaction_date,
  p.portfolio_name, p.investor_id, i.name AS investor_name, i.country
FROM stock_transactions t JOIN portfolios p USING (portfolio_id) JOIN investors i ON i.investor_id = p.investor_id
"""

TOP_PORTFOLIOS_SQL = """
SELECT i.name AS investor_name, p.portfolio_name, sum(t.shares * t.price_per_share) AS gross_traded_value
FROM stock_transactions t JOIN portfolios p USING (portfolio_id) JOIN investors i ON i.investor_id = p.investor_id
GROUP BY 1, 2 HAVING sum(t.shares * t.price_per_share) IS NOT NULL
ORDER BY gross_traded_value DESC, investor_name, portfolio_name LIMIT 5
"""

LOAD_STOCK_PRICES_SQL = f"""
SELECT stock_symbol, date, open_price, high_price, low_price, close_price, volume FROM ({STORED_PRICES_SQL})
"""

TOP_VOLUME_SYMBOL_PRICES_SQL = f"""
WITH s AS ({STORED_PRICES_SQL}),
top AS (SELECT stock_symbol FROM s GROUP BY 1 ORDER BY sum(volume) DESC, stock_symbol LIMIT 5)
SELECT date, stock_symbol, close_price FROM s WHERE stock_symbol IN (SELECT stock_symbol FROM top)
"""

PERFORMANCE_VS_BENCHMARK_SQL = f"""
WITH s AS ({STORED_PRICES_SQL}),
top AS (SELECT stock_symbol FROM s GROUP BY 1 ORDER BY max(close_price * volume) DESC NULLS LAST, stock_symbol LIMIT 5),
sym AS (SELECT date, stock_symbol, close_price,
          close_price / first(close_price ORDER BY date) OVER (PARTITION BY stock_symbol) * 100 AS normalized_price
        FROM s WHERE stock_symbol IN (SELECT stock_symbol FROM top)),
idx AS (SELECT date, closing_value,
          closing_value / first(closing_value ORDER BY date) OVER () * 100 AS normalized_index
        FROM market_indices WHERE index_id = 'IDX_BRD')
SELECT sym.date, stock_symbol, close_price, normalized_price, closing_value, normalized_index
FROM sym JOIN idx USING (date)
"""

CASCADE_DELETE_INVESTORS_SQL = """
WITH gi AS (SELECT investor_id FROM investors WHERE country = 'Ostmark'),
gp AS (SELECT portfolio_id FROM portfolios WHERE investor_id IN (SELECT investor_id FROM gi)),
gt AS (SELECT transaction_id FROM stock_transactions WHERE portfolio_id IN (SELECT portfolio_id FROM gp))
SELECT 'investors' AS table_name, (SELECT count(*) FROM gi) AS deleted, (SELECT count(*) FROM investors) - (SELECT count(*) FROM gi) AS remaining
UNION ALL SELECT 'portfolios', (SELECT count(*) FROM gp), (SELECT count(*) FROM portfolios) - (SELECT count(*) FROM gp)
UNION ALL SELECT 'stock_transactions', (SELECT count(*) FROM gt), (SELECT count(*) FROM stock_transactions) - (SELECT count(*) FROM gt)
"""

NUMBER_TRADES_SQL = """
SELECT transaction_id, row_number() OVER (ORDER BY transaction_date, transaction_id) AS seq FROM stock_transactions
"""

INDEX_DAILY_FFILL_SQL = """
WITH s AS (SELECT index_id, date, index_name, closing_value,
             lead(date) OVER (PARTITION BY index_id ORDER BY date) AS nxt FROM market_indices)
SELECT index_id, CAST(d.generate_series AS DATE) AS date, index_name, closing_value,
  CAST(d.generate_series AS DATE) <> s.date AS is_filled
FROM s, generate_series(s.date, coalesce(s.nxt - 1, s.date), INTERVAL 1 DAY) d
"""

INDEX_ROLLING_MEANS_SQL = """
SELECT index_id, date, closing_value,
  CASE WHEN count(closing_value) OVER w7 = 7 THEN avg(closing_value) OVER w7 END AS mean_7,
  CASE WHEN count(closing_value) OVER w30 = 30 THEN avg(closing_value) OVER w30 END AS mean_30
FROM market_indices
WINDOW w7 AS (PARTITION BY index_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY index_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

SMOOTHED_INDEX_SERIES_SQL = f"""
WITH f AS ({INDEX_DAILY_FFILL_SQL}),
b AS (SELECT date, closing_value AS value,
        CASE WHEN count(closing_value) OVER w = 7 THEN avg(closing_value) OVER w END AS mean_7
      FROM f WHERE index_id = 'IDX_BRD' WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
o AS (SELECT date, closing_value AS other_value FROM f WHERE index_id = 'IDX_TEC')
SELECT b.date, value, mean_7, other_value FROM b LEFT JOIN o USING (date)
"""

DESCRIBE_TRADE_NUMBERS_SQL = """
WITH v AS (SELECT transaction_type, 'price_per_share' AS column_name, price_per_share AS x FROM stock_transactions
           UNION ALL SELECT transaction_type, 'shares', CAST(shares AS DOUBLE) FROM stock_transactions)
SELECT transaction_type, column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v WHERE x IS NOT NULL GROUP BY 1, 2
"""

PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r FROM stock_prices"
    for x in PRICE_COLUMNS
    for y in PRICE_COLUMNS
)

GLOBAL_TRADE_SUMMARY_SQL = """
SELECT min(price_per_share) AS min_price, max(price_per_share) AS max_price, avg(price_per_share) AS avg_price,
  min(shares) AS min_shares, max(shares) AS max_shares, avg(shares) AS avg_shares
FROM stock_transactions
"""

MAJOR_SYMBOL_MEANS_SQL = """
SELECT stock_symbol, count(*) AS trades, count(*) / (SELECT count(*) FROM stock_transactions) AS share,
  CAST(trunc(avg(price_per_share)) AS BIGINT) AS mean_price, CAST(trunc(avg(shares)) AS BIGINT) AS mean_shares
FROM stock_transactions GROUP BY 1 HAVING count(*) / (SELECT count(*) FROM stock_transactions) > 0.05
"""

TRADE_PRICE_BOX_STATS_SQL = """
WITH q AS (SELECT transaction_type, count(price_per_share) AS n, quantile_cont(price_per_share, 0.25) AS q1,
             quantile_cont(price_per_share, 0.5) AS median, quantile_cont(price_per_share, 0.75) AS q3
           FROM stock_transactions WHERE price_per_share IS NOT NULL GROUP BY 1)
SELECT q.transaction_type, n, q1, median, q3, q3 - q1 AS iqr,
  min(price_per_share) FILTER (WHERE price_per_share >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(price_per_share) FILTER (WHERE price_per_share <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE price_per_share < q1 - 1.5 * (q3 - q1) OR price_per_share > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN stock_transactions t ON t.transaction_type IS NOT DISTINCT FROM q.transaction_type AND t.price_per_share IS NOT NULL
GROUP BY q.transaction_type, n, q1, median, q3
"""

TRADE_PRICE_HISTOGRAM_SQL = """
WITH r AS (SELECT transaction_type, min(price_per_share) AS lo, max(price_per_share) AS hi
           FROM stock_transactions WHERE price_per_share IS NOT NULL GROUP BY 1),
b AS (SELECT t.transaction_type,
        CASE WHEN hi = lo THEN 1 ELSE 1 + """ + " + ".join(
    f"CAST(price_per_share >= lo + {b} * ((hi - lo) / 10) AS INTEGER)" for b in range(1, 10)
) + """ END AS bin
      FROM stock_transactions t JOIN r ON t.transaction_type IS NOT DISTINCT FROM r.transaction_type
      WHERE price_per_share IS NOT NULL),
c AS (SELECT transaction_type, bin, count(*) AS n FROM b GROUP BY ALL),
spine AS (SELECT transaction_type, lo, hi, CAST(s.generate_series AS INTEGER) AS bin FROM r, generate_series(1, 10) s)
SELECT spine.transaction_type, spine.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (spine.bin - 1) * ((hi - lo) / 10) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + spine.bin * ((hi - lo) / 10) END AS upper,
  coalesce(c.n, 0) AS n
FROM spine LEFT JOIN c ON c.transaction_type IS NOT DISTINCT FROM spine.transaction_type AND c.bin = spine.bin
"""

ORPHAN_PORTFOLIO_TRADES_SQL = """
SELECT 'trade' AS kind, transaction_id AS child_id, portfolio_id AS missing_id FROM stock_transactions
WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios)
UNION ALL
SELECT 'portfolio', portfolio_id, investor_id FROM portfolios
WHERE investor_id IS NOT NULL AND investor_id NOT IN (SELECT investor_id FROM investors)
"""

INVESTORS_PER_YEAR_SQL = """
WITH c AS (SELECT year(created_at) AS year, count(*) AS n FROM investors GROUP BY 1)
SELECT CAST(y.generate_series AS INTEGER) AS year, coalesce(c.n, 0) AS n
FROM generate_series((SELECT min(year) FROM c), (SELECT max(year) FROM c)) y LEFT JOIN c ON c.year = y.generate_series
"""

SYMBOLS_WITH_PRICE_AND_TRADES_SQL = """
SELECT DISTINCT stock_symbol, stock_symbol IN (SELECT stock_symbol FROM stock_prices) AS has_prices FROM stock_transactions
"""

PORTFOLIO_DAILY_VALUE_SQL = """
WITH prices AS (SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY stock_symbol, date ORDER BY fetched_at) = 1),
counted AS (
  SELECT t.*, CASE transaction_type WHEN 'SELL' THEN -shares ELSE shares END AS moved FROM stock_transactions t
  WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios) AND stock_symbol IS NOT NULL AND length(stock_symbol) <= 10
    AND coalesce(transaction_type IN ('BUY', 'SELL'), true) AND coalesce(shares > 0, true) AND coalesce(price_per_share > 0, true)
),
days AS (SELECT DISTINCT date FROM prices),
positions AS (
  SELECT portfolio_id, stock_symbol, d.date, sum(moved) AS position
  FROM counted JOIN days d ON CAST(transaction_date AS DATE) <= d.date GROUP BY ALL
)
SELECT portfolio_id, p.date, coalesce(sum(position * close_price), 0) AS market_value,
  count(*) FILTER (close_price IS NULL AND position <> 0) AS unpriced_symbols
FROM positions p ASOF LEFT JOIN (SELECT * FROM prices WHERE close_price IS NOT NULL) c ON p.stock_symbol = c.stock_symbol AND p.date >= c.date
GROUP BY ALL
"""

TRADING_SQL = {
    "portfolio_daily_value": PORTFOLIO_DAILY_VALUE_SQL,
    "trim_trade_outliers": TRIM_TRADE_OUTLIERS_SQL,
    "drop_large_trades": DROP_LARGE_TRADES_SQL,
    "impute_close_prices": IMPUTE_CLOSE_PRICES_SQL,
    "bucketize_trade_shares": BUCKETIZE_TRADE_SHARES_SQL,
    "trade_constraint_violations": TRADE_CONSTRAINT_VIOLATIONS_SQL,
    "join_trade_dimensions": JOIN_TRADE_DIMENSIONS_SQL,
    "top_portfolios": TOP_PORTFOLIOS_SQL,
    "load_stock_prices": LOAD_STOCK_PRICES_SQL,
    "top_volume_symbol_prices": TOP_VOLUME_SYMBOL_PRICES_SQL,
    "performance_vs_benchmark": PERFORMANCE_VS_BENCHMARK_SQL,
    "cascade_delete_investors": CASCADE_DELETE_INVESTORS_SQL,
    "number_trades": NUMBER_TRADES_SQL,
    "index_daily_ffill": INDEX_DAILY_FFILL_SQL,
    "index_rolling_means": INDEX_ROLLING_MEANS_SQL,
    "smoothed_index_series": SMOOTHED_INDEX_SERIES_SQL,
    "describe_trade_numbers": DESCRIBE_TRADE_NUMBERS_SQL,
    "price_correlations": PRICE_CORRELATIONS_SQL,
    "global_trade_summary": GLOBAL_TRADE_SUMMARY_SQL,
    "major_symbol_means": MAJOR_SYMBOL_MEANS_SQL,
    "trade_price_box_stats": TRADE_PRICE_BOX_STATS_SQL,
    "trade_price_histogram": TRADE_PRICE_HISTOGRAM_SQL,
    "orphan_portfolio_trades": ORPHAN_PORTFOLIO_TRADES_SQL,
    "investors_per_year": INVESTORS_PER_YEAR_SQL,
    "symbols_with_price_and_trades": SYMBOLS_WITH_PRICE_AND_TRADES_SQL,
}
