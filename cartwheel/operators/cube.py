"""Sales for every combination of month, state, gender, age band and segment, totals included."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import segment_label
from cartwheel.operators.features import customers_with_state, with_customers
from cartwheel.sources.runs import LatestRun

MONTH = "sale_month"
BUYER_DIMENSIONS = ["state_name", "gender", "age_band", "segment"]
DIMENSIONS = [MONTH, *BUYER_DIMENSIONS]


def sales_cube(run: LatestRun, shoppers: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Transactions, distinct buyers and revenue for each of the 32 subsets of the dimensions.

    ``grouped_by`` names the dimensions of a row's grouping, joined by commas; null is a value
    of its own there, while dimensions outside the grouping are always null. Every transaction counts: one without a
    known customer has null customer attributes.

    Distinct buyers need no distinct count. A customer has one state, gender, age band and segment, so once
    transactions are added up per customer, and per customer and month, each row is another buyer of its group. The two
    small tables that this gives are then rolled up, so no transaction is ever copied 32 times.
    """
    month = F.trunc(F.to_date("purchase_time"), "month")
    sums = [F.count(F.lit(1)).alias("transactions"), F.sum("total_price").alias("revenue")]
    monthly = run.transactions.groupBy("customer_id", month.alias(MONTH)).agg(*sums).persist()
    attributes = customers_with_state(shoppers, postal_codes).select(
        "customer_id",
        "state_name",
        "gender",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        segment_label(F.col("buyer_habit"), F.col("buyer_spending")).alias("segment"),
    )
    totals = [F.sum(c).alias(c) for c in ("transactions", "revenue")]
    overall = monthly.groupBy("customer_id").agg(*totals).withColumn(MONTH, F.lit(None).cast("date"))

    def rolled_up(per_customer: DataFrame, fixed: list[str]) -> DataFrame:
        buyers = F.count("customer_id").alias("buyers")
        cells = per_customer.join(attributes, "customer_id", "left").groupBy(*DIMENSIONS).agg(buyers, *totals)
        sets = [[*fixed, *subset] for size in range(len(BUYER_DIMENSIONS) + 1) for subset in combinations(BUYER_DIMENSIONS, size)]
        used = [*fixed, *BUYER_DIMENSIONS]
        names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in used))
        found = cells.groupingSets([[F.col(c) for c in s] for s in sets], *map(F.col, used)).agg(
            names.alias("grouped_by"), F.sum("buyers").alias("buyers"), *totals
        )
        return found if MONTH in fixed else found.withColumn(MONTH, F.lit(None).cast("date"))

    return (
        rolled_up(monthly, [MONTH])
        .unionByName(rolled_up(overall, []))
        .where("transactions is not null")  # an empty run has no grand total
        .select("grouped_by", *DIMENSIONS, "transactions", "buyers", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )


# Equivalent SQL (DuckDB dialect), with a distinct count in each grouping.
SALES_CUBE_SQL = with_customers(
    f"""
, sales AS (
  SELECT CAST(date_trunc('month', t.purchase_time) AS DATE) AS sale_month, c.state_name, c.gender,
         CAST(floor(c.age / 10) * 10 AS INT) AS age_band, c.buyer_habit || ' ' || c.buyer_spending AS segment,
         t.customer_id, t.total_price
  FROM run_tx t LEFT JOIN customers c ON t.customer_id = c.customer_id
)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS grouped_by,
       {", ".join(DIMENSIONS)}, count(*) AS transactions, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total_price), 0) AS revenue
FROM sales GROUP BY CUBE ({", ".join(DIMENSIONS)})
"""
)
