"""Back-testing lottery tickets against a draw history (six numbers from 49).

Tickets and draws are tables with a ``numbers`` column holding a sorted, distinct array.
Tickets and draws meet through the combinations of numbers that they contain, never pair by
pair, so both may be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import comb
from quarry.operators.relational import match_sets

POOL = 49
PICKS = 6


def expected_share(k: int, pool: int = POOL, picks: int = PICKS) -> float:
    """Probability that a ticket shares exactly ``k`` numbers with a draw."""
    return comb(picks, k) * comb(pool - picks, picks - k) / comb(pool, picks)


def jackpot_odds(pool: int = POOL, picks: int = PICKS) -> int:
    return comb(pool, picks)


def _combinations(sets: DataFrame, count: str) -> DataFrame:
    """How many of the sets contain each combination of numbers, the empty one included."""
    distinct = sets.where("numbers is not null").groupBy("numbers").agg(F.count(F.lit(1)).alias(count))
    every = F.expr("transform(sequence(0, shiftleft(1, size(numbers)) - 1), mask -> filter(numbers, (x, i) -> getbit(mask, i) = 1))")
    return distinct.select(F.explode(every).alias("shared"), count).groupBy("shared").agg(F.sum(count).alias(count))


def match_distribution(tickets: DataFrame, draws: DataFrame, picks: int = PICKS) -> DataFrame:
    """Per k = 0..picks: ticket-draw pairs with exactly k common numbers, observed and expected shares.

    A pair with m common numbers shares comb(m, j) combinations of j numbers. The pairs with
    exactly k follow from the counts of shared combinations by inclusion and exclusion.
    """
    shared = _combinations(tickets, "t").join(_combinations(draws, "d"), "shared").select(F.size("shared").alias("j"), (F.col("t") * F.col("d")).alias("n"))

    def exactly(k: int):
        return sum(F.coalesce(F.sum(F.when(F.col("j") == j, F.col("n"))), F.lit(0)) * ((-1) ** (j - k) * comb(j, k)) for j in range(k, picks + 1))

    rows = [F.struct(F.lit(k).alias("k"), exactly(k).cast("long").alias("pairs"), F.lit(expected_share(k, POOL, picks)).alias("expected_share")) for k in range(picks + 1)]
    counted = shared.agg(F.array(*rows).alias("rows"), F.sum(F.when(F.col("j") == 0, F.col("n"))).alias("total"))
    share = F.try_divide(F.col("pairs").cast("double"), F.col("total").cast("double")).alias("observed_share")
    return counted.select("total", F.inline("rows")).select("k", "pairs", share, "expected_share")


def player_odds(tickets: DataFrame, player: str) -> DataFrame:
    """Per player: ticket rows, distinct number sets and the jackpot chance they give in one draw."""
    return tickets.groupBy(F.col(player).alias("player")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("numbers").alias("distinct_tickets"),
    ).withColumn("jackpot_probability", F.col("distinct_tickets") / F.lit(float(jackpot_odds())))


def history_match(tickets: DataFrame, draws: DataFrame, id_col: str) -> DataFrame:
    """Per ticket: its numbers, how many draws had the same set, and whether any did."""
    out = match_sets(tickets.select(id_col, "numbers"), draws.select("numbers"), "numbers", "times_drawn")
    return out.select(id_col, "numbers", "times_drawn", (F.col("times_drawn") > 0).alias("ever_drawn"))
