"""The trading database: loading it under its rules, and the gains realized by its sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.trading import trade_rules
from quarry.session import scratch_path
from quarry.tables import read_table

TABLES = ("investors", "portfolios", "stock_transactions")


def _not_longer(column: str, limit: int) -> Column:
    return F.length(column) <= limit


def _with_broken_rules(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules``; a rule that is unknown because of a NULL is kept."""
    broken = [F.when(~F.coalesce(kept, F.lit(True)), F.lit(name)) for name, kept in rules.items()]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*broken)))


def _with_parent(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add ``has_parent``: whether ``key`` names a stored row. A NULL key names none."""
    parents = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    return rows.join(parents, key, "left").withColumn("has_parent", F.col("_stored").isNotNull()).drop("_stored")


def load_trading_database(investors: DataFrame, portfolios: DataFrame, trades: DataFrame, root: str) -> DataFrame:
    """Store investors, portfolios and trades that keep all rules, and return the rejected rows.

    Each table is written below ``root``, a new folder for each load, as ``<table>/part=stored`` and
    ``<table>/part=rejected``, the latter with the ``broken_rules``. Parents are stored first, so what
    belongs to a rejected row is rejected too. Of several investors with one email, the smallest id
    that keeps the other rules is stored.

    Returns ``table_name``, ``row_id`` and ``broken_rules``.
    """
    spark = investors.sparkSession
    rejected = []

    def store(name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
        # one pass over the checks writes both parts
        flagged = checked.select(*columns, "broken_rules", F.when(F.size("broken_rules") == 0, "stored").otherwise("rejected").alias("part"))
        flagged.write.partitionBy("part").parquet(f"{root}/{name}")
        written = spark.read.schema(flagged.schema).parquet(f"{root}/{name}")
        rejected.append(written.where("part = 'rejected'").select(F.lit(name).alias("table_name"), F.col(columns[0]).cast("long").alias("row_id"), "broken_rules"))
        return written.where("part = 'stored'").select(*columns)

    lengths = {"name_length": _not_longer("name", 100), "email_length": _not_longer("email", 100), "country_length": _not_longer("country", 50)}
    measured = _with_broken_rules(investors, lengths)
    # a grouped minimum instead of a window: an email that very many rows share is no hot group
    first = measured.where((F.size("broken_rules") == 0) & F.col("email").isNotNull()).groupBy("email").agg(F.min("investor_id").alias("_first"))
    checked = _with_broken_rules(measured.drop("broken_rules").join(first, "email", "left"), lengths | {"email_unique": F.col("_first") >= F.col("investor_id")})
    stored = store("investors", checked, investors.columns)

    checked = _with_broken_rules(_with_parent(portfolios, stored, "investor_id"), {"name_length": _not_longer("portfolio_name", 100), "investor_exists": F.col("has_parent")})
    stored = store("portfolios", checked, portfolios.columns)

    rules = {
        "symbol_length": _not_longer("stock_symbol", 10),
        "type_check": F.col("transaction_type").isin("BUY", "SELL"),
        "shares_check": F.col("shares") > 0,
        "price_check": F.col("price_per_share") > 0,
        "portfolio_exists": F.col("has_parent"),
    }
    store("stock_transactions", _with_broken_rules(_with_parent(trades, stored, "portfolio_id"), rules), trades.columns)
    return rejected[0].unionByName(rejected[1]).unionByName(rejected[2])


def realized_gains(trades: DataFrame, portfolios: DataFrame) -> DataFrame:
    """The gain of every sale, where the shares bought first are sold first.

    Shares of a holding (portfolio and symbol) are numbered as they are bought. Sales take them in that
    order, so a sale covers a range of numbers, and its cost is the running cost of all purchases at the
    end of the range less that at its start. A sale beyond the holding empties it; the excess has no cost
    and is not made up for later. Trades that break a rule of the trading database, or name an unknown
    portfolio, don't count. Missing share numbers count as 0.

    ``proceeds``, ``cost_basis`` and ``realized_gain`` are 0 where no share was matched, and otherwise
    NULL if a price they need is missing.
    """
    allowed = F.lit(True)
    for _, rule in trade_rules():
        allowed = allowed & F.coalesce(rule, F.lit(True))
    counted = trades.where(allowed & F.col("transaction_type").isin("BUY", "SELL")).join(portfolios.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
    holding, is_sale = ["portfolio_id", "stock_symbol"], F.col("transaction_type") == "SELL"
    # decimals keep the running sums exact, so that a gain doesn't depend on what was traded before
    price = F.col("price_per_share").try_cast("decimal(18,6)")
    rows = counted.select(*holding, "transaction_id", "transaction_date", is_sale.alias("is_sale"), F.coalesce(F.col("shares").cast("long"), F.lit(0)).alias("shares"), price.alias("price"))

    in_time = Window.partitionBy(*holding).orderBy("transaction_date", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.when(~F.col("is_sale"), F.col("shares")).otherwise(0)
    cost = bought * F.coalesce("price", F.lit(0).cast("decimal(18,6)"))
    rows = rows.select(
        "*",
        F.sum(bought).over(in_time).alias("bought"),
        F.sum(F.when(F.col("is_sale"), F.col("shares")).otherwise(0)).over(in_time).alias("sold"),
        F.sum(cost).over(in_time).alias("cost"),
        F.sum(F.when(F.col("price").isNull(), bought).otherwise(0)).over(in_time).alias("unpriced"),
    )
    # the most that sales have ever been ahead of purchases is what they could not cover
    uncovered = F.greatest(F.max(F.col("sold") - F.col("bought")).over(in_time), F.lit(0))
    rows = rows.withColumn("taken", F.col("sold") - uncovered)

    # where a purchase ends, the running cost is known; a sale inside the next purchase adds a part of it
    by_share = Window.partitionBy(*holding).orderBy("at", "is_sale", "transaction_date", "transaction_id")
    before = by_share.rowsBetween(Window.unboundedPreceding, -1)
    purchase = F.struct((F.col("bought") - F.col("shares")).alias("start"), "price", (F.col("cost") - F.col("shares") * F.coalesce("price", F.lit(0))).alias("cost"),
                        (F.col("unpriced") - F.when(F.col("price").isNull(), F.col("shares")).otherwise(0)).alias("unpriced"))
    rows = rows.withColumn("at", F.when(F.col("is_sale"), F.col("taken")).otherwise(F.col("bought") - F.col("shares")))
    rows = rows.withColumn("lot", F.last(F.when(~F.col("is_sale"), purchase), ignorenulls=True).over(by_share.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    inside = F.col("at") - F.col("lot.start")
    rows = rows.withColumn("reached", F.when(F.col("is_sale"), F.struct(
        F.col("at").alias("at"),
        (F.col("lot.cost") + inside * F.coalesce("lot.price", F.lit(0))).alias("cost"),
        (F.col("lot.unpriced") + F.when(F.col("lot.price").isNull(), inside).otherwise(0)).alias("unpriced"),
    )))
    sales = rows.withColumn("previous", F.last("reached", ignorenulls=True).over(before)).where("is_sale")

    def moved(name: str) -> Column:
        return F.col(f"reached.{name}") - F.coalesce(F.col(f"previous.{name}"), F.lit(0))

    sales = sales.withColumn("matched", moved("at"))
    none = F.col("matched") == 0
    proceeds = F.when(none, 0).otherwise(F.col("matched") * F.col("price"))
    basis = F.when(none, 0).when(moved("unpriced") == 0, moved("cost"))
    return sales.select(
        "transaction_id", "portfolio_id", "stock_symbol",
        F.col("matched").alias("shares_matched"),
        (F.col("shares") - F.col("matched")).alias("shares_uncovered"),
        proceeds.cast("double").alias("proceeds"),
        basis.cast("double").alias("cost_basis"),
        F.round(proceeds - basis, 2).cast("double").alias("realized_gain"),
    )


def load_trading_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trading_database(*(read_table(spark, data_dir, name) for name in TABLES), scratch_path(spark, "trading_database"))


def realized_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return realized_gains(read_table(spark, data_dir, "stock_transactions"), read_table(spark, data_dir, "portfolios"))


LOAD_TRADING_DATABASE_SQL = """
WITH i AS (SELECT *, list_filter([CASE WHEN length(name) > 100 THEN 'name_length' END, CASE WHEN length(email) > 100 THEN 'email_length' END,
             CASE WHEN length(country) > 50 THEN 'country_length' END], lambda x: x IS NOT NULL) AS b FROM investors),
f AS (SELECT email, min(investor_id) AS first_id FROM i WHERE len(b) = 0 GROUP BY 1),
ir AS (SELECT investor_id, CASE WHEN first_id < investor_id THEN list_append(b, 'email_unique') ELSE b END AS b FROM i LEFT JOIN f USING (email)),
pr AS (SELECT portfolio_id, list_filter([CASE WHEN length(portfolio_name) > 100 THEN 'name_length' END,
         CASE WHEN investor_id IS NULL OR investor_id NOT IN (SELECT investor_id FROM ir WHERE len(b) = 0) THEN 'investor_exists' END], lambda x: x IS NOT NULL) AS b FROM portfolios),
tr AS (SELECT transaction_id, list_filter([CASE WHEN length(stock_symbol) > 10 THEN 'symbol_length' END,
         CASE WHEN transaction_type NOT IN ('BUY', 'SELL') THEN 'type_check' END, CASE WHEN shares <= 0 THEN 'shares_check' END,
         CASE WHEN price_per_share <= 0 THEN 'price_check' END,
         CASE WHEN portfolio_id IS NULL OR portfolio_id NOT IN (SELECT portfolio_id FROM pr WHERE len(b) = 0) THEN 'portfolio_exists' END], lambda x: x IS NOT NULL) AS b FROM stock_transactions)
SELECT 'investors', investor_id, b FROM ir WHERE len(b) > 0 UNION ALL
SELECT 'portfolios', portfolio_id, b FROM pr WHERE len(b) > 0 UNION ALL
SELECT 'stock_transactions', transaction_id, b FROM tr WHERE len(b) > 0
"""

BROKERAGE_SQL = {"load_trading_database": LOAD_TRADING_DATABASE_SQL}
