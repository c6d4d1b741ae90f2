"""Segment, demographic, regional and time reports over the store tables.

Every report aggregates before it joins: transactions are first rolled up per
customer (one shuffle on customer_id, with map-side partial aggregation for
hot customers), then joined to the customer table and grouped again by the
report key. Final rankings run over the few aggregated rows only (states,
postal codes, segments, periods), whose count is bounded by the domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.binning import bin_bounds, bin_lower, bin_upper, equal_width_bin
from cartwheel.functions.codes import canonical_category
from cartwheel.operators.features import (
    CANONICAL_CATEGORY_SQL,
    customers_with_state,
    distinct_shoppers,
    with_customers,
    with_features,
)
from cartwheel.operators.ranking import exact_quantiles
from cartwheel.schemas import SPENDING_TIERS
from cartwheel.sources.runs import LatestRun


def _ranked(df: DataFrame, order: list, name: str, fn=F.row_number, partition: list | None = None) -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(name, fn().over(w).cast("int"))


# ---------------------------------------------------------------- profile counts


def category_counts(catalog: DataFrame) -> DataFrame:
    """Products per canonical category, most first; null categories left out."""
    counts = (
        catalog.select(canonical_category(F.col("category")).alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return _ranked(counts, [F.desc("product_count"), F.asc("category")], "category_rank")


def gender_counts(shoppers: DataFrame) -> DataFrame:
    """Shoppers per non-null gender, most first, ties by gender."""
    counts = (
        distinct_shoppers(shoppers)
        .where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return _ranked(counts, [F.desc("customer_count"), F.asc("gender")], "gender_rank")


def state_counts(shoppers: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Shoppers per state through their padded zip, most first."""
    counts = (
        customers_with_state(shoppers, postal_codes)
        .where(F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return _ranked(counts, [F.desc("customer_count"), F.asc("state_name")], "state_rank")


def _histogram_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).first()
    if row["lo"] is None:
        return None, None
    lo, hi = row["lo"], row["hi"]
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def age_histogram(shoppers: DataFrame, bins: int = 15) -> DataFrame:
    """Shopper ages in ``bins`` equal-width bins from the youngest to the oldest; empty bins show 0."""
    ages = distinct_shoppers(shoppers).select("age").where(F.col("age").isNotNull())
    spark = shoppers.sparkSession
    lo, hi = _histogram_range(ages, "age")
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("customer_count"),
        )
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    counts = ages.groupBy(equal_width_bin(F.col("age").cast("double"), lo_c, hi_c, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        bin_lower(F.col("bin"), lo_c, hi_c, bins).alias("lower"),
        bin_upper(F.col("bin"), lo_c, hi_c, bins).alias("upper"),
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
    )


def spend_by_feature(features: DataFrame, x_col: str = "age", y_col: str = "total_spent", bins: int = 15) -> DataFrame:
    """Customer counts on a grid of ``x_col`` against ``y_col``; only non-empty cells appear."""
    pts = features.select(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y"))
    row = pts.agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"), F.max("y").alias("yh")).first()
    schema = "x_bin int, y_bin int, x_lower double, x_upper double, y_lower double, y_upper double, customer_count bigint"
    if row["xl"] is None or row["yl"] is None:
        return features.sparkSession.createDataFrame([], schema)
    xl, xh = bin_bounds(F.lit(row["xl"]), F.lit(row["xh"]))
    yl, yh = bin_bounds(F.lit(row["yl"]), F.lit(row["yh"]))
    cells = pts.groupBy(
        equal_width_bin(F.col("x"), xl, xh, bins).alias("x_bin"),
        equal_width_bin(F.col("y"), yl, yh, bins).alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("customer_count"))
    return cells.select(
        "x_bin",
        "y_bin",
        bin_lower(F.col("x_bin"), xl, xh, bins).alias("x_lower"),
        bin_upper(F.col("x_bin"), xl, xh, bins).alias("x_upper"),
        bin_lower(F.col("y_bin"), yl, yh, bins).alias("y_lower"),
        bin_upper(F.col("y_bin"), yl, yh, bins).alias("y_upper"),
        F.col("customer_count").cast("long"),
    )


# ---------------------------------------------------------------- segment reports


def segment_sales_matrix(features: DataFrame) -> DataFrame:
    """Total spend with habits as rows and spending tiers as columns; empty cells are null."""
    return (
        features.groupBy("buyer_habit")
        .pivot("buyer_spending", SPENDING_TIERS)
        .agg(F.sum("total_spent"))
        .select("buyer_habit", *[F.col(t).cast("double").alias(t) for t in SPENDING_TIERS])
    )


def segment_revenue_share(features: DataFrame) -> DataFrame:
    """Revenue, customers, share of all revenue and rank per segment."""
    seg = features.groupBy(F.col("buyer_habit_spend").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("revenue")
    )
    # At most six segment rows reach these windows.
    seg = seg.withColumn("share", F.col("revenue") / F.sum("revenue").over(Window.partitionBy()))
    return _ranked(seg, [F.desc("revenue"), F.asc("segment")], "revenue_rank").select(
        "segment", F.col("customers").cast("long"), F.col("revenue").cast("double"), "share", "revenue_rank"
    )


def promotion_share_by_segment(features: DataFrame) -> DataFrame:
    """Share of items bought on sale or on display per habit and spending tier."""
    promoted = F.col("both_on_sale_and_display") + F.col("on_sale_only") + F.col("on_display_only")
    agg = features.groupBy("buyer_habit", "buyer_spending").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("products_purchased").alias("items"),
        F.sum(promoted).alias("promoted_items"),
    )
    return agg.select(
        "buyer_habit",
        "buyer_spending",
        F.col("customers").cast("long"),
        F.col("items").cast("long"),
        F.col("promoted_items").cast("long"),
        F.try_divide(F.col("promoted_items").cast("double"), F.col("items").cast("double")).alias("promoted_share"),
    )


def gender_segment_mix(shoppers: DataFrame) -> DataFrame:
    """Shoppers per gender and segment, with the segment's share within the gender."""
    combos = distinct_shoppers(shoppers).groupBy("gender", "buyer_habit", "buyer_spending").agg(
        F.count(F.lit(1)).alias("customers")
    )
    per_gender = F.sum("customers").over(Window.partitionBy("gender"))
    return combos.select(
        "gender", "buyer_habit", "buyer_spending", F.col("customers").cast("long"),
        (F.col("customers") / per_gender).alias("share_of_gender"),
    )


def spend_distribution(features: DataFrame, probabilities: tuple = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Count, range, mean, population standard deviation and exact quantiles of total spend."""
    stats = features.agg(
        F.count("total_spent").alias("count"),
        F.min("total_spent").alias("min"),
        F.max("total_spent").alias("max"),
        F.avg("total_spent").alias("mean"),
        F.stddev_pop("total_spent").alias("stddev_pop"),
    ).first()
    q = exact_quantiles(features, "total_spent", list(probabilities))
    rows = [(k, None if stats[k] is None else float(stats[k])) for k in ["count", "min", "max", "mean", "stddev_pop"]]
    rows += [(f"p{round(p * 100)}", q[p]) for p in probabilities]
    return features.sparkSession.createDataFrame(rows, "statistic string, value double")


def high_spenders(features: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Customers whose total spend is strictly above the given exact quantile."""
    threshold = exact_quantiles(features, "total_spent", [quantile])[quantile]
    return features.where(F.col("total_spent") > F.lit(threshold)).select(
        "customer_id", "age", "state_name", "buyer_habit_spend", "purchase_count", "products_purchased",
        "avg_spent", "total_spent", F.lit(threshold).cast("double").alias("threshold"),
    )


CORRELATION_FEATURES = ["age", "purchase_count", "total_spent", "avg_spent", "avg_var", "products_purchased", "avg_price"]


def feature_correlation(features: DataFrame, cols: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of features from one aggregation pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    x = features.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.stddev_pop(c).alias(f"sd_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"cov_{a}__{b}") for a, b in pairs]
    stats = x.agg(*aggs)
    stacked = ", ".join(
        f"'{a}', '{b}', `cov_{a}__{b}`, `sd_{a}`, `sd_{b}`" for a, b in pairs
    )
    long = stats.selectExpr(f"stack({len(pairs)}, {stacked}) AS (feature_a, feature_b, cov, sd_a, sd_b)")
    corr = F.when((F.col("sd_a") == 0) | (F.col("sd_b") == 0), F.lit(None)).otherwise(
        F.least(F.greatest(F.col("cov") / (F.col("sd_a") * F.col("sd_b")), F.lit(-1.0)), F.lit(1.0))
    )
    return long.select("feature_a", "feature_b", corr.alias("correlation"))


# ---------------------------------------------------------------- transaction reports


def _per_customer_sales(tx: DataFrame) -> DataFrame:
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
    )


def age_group_spend(shoppers: DataFrame, run: LatestRun) -> DataFrame:
    """Transactions, buyers, total and mean amount per ten-year age band."""
    per_cust = _per_customer_sales(run.transactions.where(F.col("customer_id").isNotNull()))
    people = distinct_shoppers(shoppers).where(F.col("age").isNotNull()).select("customer_id", "age")
    banded = people.join(per_cust, "customer_id").withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    agg = banded.groupBy("age_band").agg(
        F.sum("transactions").alias("transactions"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").alias("total_amount"),
        F.sum("priced").alias("priced"),
    )
    return agg.select(
        "age_band", F.col("transactions").cast("long"), F.col("customers").cast("long"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).cast("double").alias("total_amount"),
        F.try_divide(F.col("total_amount"), F.col("priced").cast("double")).alias("avg_amount"),
    )


def demographic_spend(shoppers: DataFrame, run: LatestRun) -> DataFrame:
    """Buyers, transactions and revenue per gender and ten-year age band; nulls are groups."""
    per_cust = _per_customer_sales(run.transactions.where(F.col("customer_id").isNotNull()))
    people = distinct_shoppers(shoppers).select("customer_id", "gender", "age")
    agg = (
        people.join(per_cust, "customer_id")
        .withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
        .groupBy("gender", "age_band")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("transactions").alias("transactions"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    return agg.select(
        "gender", "age_band", F.col("buyers").cast("long"), F.col("transactions").cast("long"),
        F.col("revenue").cast("double"), (F.col("revenue") / F.col("buyers")).alias("revenue_per_buyer"),
    )


def _customers_with_sales(shoppers: DataFrame, postal_codes: DataFrame, run: LatestRun) -> DataFrame:
    per_cust = _per_customer_sales(run.transactions.where(F.col("customer_id").isNotNull()))
    return customers_with_state(shoppers, postal_codes).select("customer_id", "zip", "state_name").join(
        per_cust, "customer_id", "left"
    )


def zip_sales(shoppers: DataFrame, postal_codes: DataFrame, run: LatestRun) -> DataFrame:
    """Customers, buyers, transactions and revenue per padded zip, ranked by revenue (1, 1, 3)."""
    agg = (
        _customers_with_sales(shoppers, postal_codes, run)
        .where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(
            F.any_value("state_name").alias("state_name"),
            F.count(F.lit(1)).alias("customers"),
            F.count("transactions").alias("buyers"),
            F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    # One row per postal code reaches the ranking window. Revenue is ranked in
    # whole cents, so float noise from summation order never splits a tie.
    ranked = _ranked(agg, [F.desc(F.round("revenue", 2))], "revenue_rank", F.rank)
    return ranked.select(
        "zip", "state_name", F.col("customers").cast("long"), F.col("buyers").cast("long"),
        F.col("transactions").cast("long"), F.col("revenue").cast("double"), "revenue_rank",
    )


def state_sales(shoppers: DataFrame, postal_codes: DataFrame, run: LatestRun) -> DataFrame:
    """Customers, buyers, transactions, revenue and revenue per customer per state, ranked."""
    agg = (
        _customers_with_sales(shoppers, postal_codes, run)
        .where(F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("transactions").alias("buyers"),
            F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    ranked = _ranked(agg, [F.desc(F.round("revenue", 2))], "revenue_rank", F.rank)
    return ranked.select(
        "state_name", F.col("customers").cast("long"), F.col("buyers").cast("long"),
        F.col("transactions").cast("long"), F.col("revenue").cast("double"),
        (F.col("revenue") / F.col("customers")).alias("revenue_per_customer"), "revenue_rank",
    )


def peak_periods(run: LatestRun) -> DataFrame:
    """Transactions and revenue by weekday (1 = Monday) and by month, ranked within each grain."""
    tx = run.transactions.where(F.col("purchase_time").isNotNull())
    days = F.struct(F.lit("weekday").alias("grain"), (F.weekday("purchase_time") + 1).alias("period"))
    months = F.struct(F.lit("month").alias("grain"), F.month("purchase_time").alias("period"))
    agg = (
        tx.select(F.explode(F.array(days, months)).alias("g"), "total_price")
        .groupBy(F.col("g.grain").alias("grain"), F.col("g.period").cast("int").alias("period"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_price").alias("revenue"))
    )
    ranked = _ranked(agg, [F.desc("transactions")], "period_rank", F.rank, partition=["grain"])
    return ranked.select(
        "grain", "period", F.col("transactions").cast("long"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"), "period_rank",
    )


def daily_calendar(run: LatestRun) -> DataFrame:
    """Every date from the first to the last purchase date with transactions and revenue (0 when none)."""
    tx = run.transactions.where(F.col("purchase_time").isNotNull()).withColumn("sale_date", F.to_date("purchase_time"))
    daily = tx.groupBy("sale_date").agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_price").alias("revenue"))
    bounds = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    spark = tx.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "sale_date date, period int, transactions bigint, revenue double")
    n_days = (bounds["hi"] - bounds["lo"]).days + 1
    calendar = spark.range(n_days).select(
        F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("sale_date"),
        (F.col("id") + 1).cast("int").alias("period"),
    )
    return calendar.join(daily, "sale_date", "left").select(
        "sale_date", "period", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"),
    )


def purchase_interval(run: LatestRun) -> DataFrame:
    """Purchases, first and last purchase, and mean and largest gap in days per customer.

    The largest gap needs consecutive purchases. To keep a hot customer from
    landing in one task, gaps are first taken inside (customer, hour) groups,
    and the gaps between groups come from a second pass over the small
    per-hour summaries.
    """
    tx = run.transactions.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull()).select(
        "customer_id", "purchase_time", F.date_trunc("hour", "purchase_time").alias("slot")
    )
    w_in = Window.partitionBy("customer_id", "slot").orderBy("purchase_time")
    gaps = tx.withColumn("gap", F.timestamp_diff("SECOND", F.lag("purchase_time").over(w_in), F.col("purchase_time")))
    slots = gaps.groupBy("customer_id", "slot").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("purchase_time").alias("lo"),
        F.max("purchase_time").alias("hi"),
        F.max("gap").alias("inner_gap"),
    )
    w_slot = Window.partitionBy("customer_id").orderBy("slot")
    slots = slots.withColumn("cross_gap", F.timestamp_diff("SECOND", F.lag("hi").over(w_slot), F.col("lo")))
    per = slots.groupBy("customer_id").agg(
        F.sum("n").alias("purchases"),
        F.min("lo").alias("first_purchase"),
        F.max("hi").alias("last_purchase"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    )
    span = F.timestamp_diff("SECOND", F.col("first_purchase"), F.col("last_purchase"))
    return per.select(
        "customer_id",
        F.col("purchases").cast("long"),
        "first_purchase",
        "last_purchase",
        F.when(F.col("purchases") > 1, span / 86400.0 / (F.col("purchases") - 1)).alias("mean_gap_days"),
        F.when(F.col("purchases") > 1, F.col("max_gap") / 86400.0).alias("max_gap_days"),
    )


def first_purchase_deviation(run: LatestRun) -> DataFrame:
    """Squared gap between each customer's earliest purchase amount and their mean amount."""
    tx = run.transactions.where(
        F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull() & F.col("total_price").isNotNull()
    )
    order = F.struct("purchase_time", "transaction_id")
    per = tx.groupBy("customer_id").agg(
        F.min_by("transaction_id", order).alias("first_transaction_id"),
        F.min_by("total_price", order).alias("first_total"),
        F.avg("total_price").alias("mean_total"),
    )
    return per.select(
        "customer_id", "first_transaction_id", "first_total", "mean_total",
        F.pow(F.col("first_total") - F.col("mean_total"), 2).alias("deviation"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)


CATEGORY_COUNTS_SQL = f"""
WITH c AS (
  SELECT {CANONICAL_CATEGORY_SQL("category")} AS category FROM product_catalog
), n AS (
  SELECT category, CAST(count(*) AS BIGINT) AS product_count FROM c WHERE category IS NOT NULL GROUP BY 1
)
SELECT category, product_count,
       CAST(row_number() OVER (ORDER BY product_count DESC, category) AS INT) AS category_rank
FROM n
"""

GENDER_COUNTS_SQL = with_customers(
    """
, n AS (SELECT gender, CAST(count(*) AS BIGINT) AS customer_count FROM shopper_rows
        WHERE gender IS NOT NULL GROUP BY 1)
SELECT gender, customer_count,
       CAST(row_number() OVER (ORDER BY customer_count DESC, gender) AS INT) AS gender_rank
FROM n
"""
)

STATE_COUNTS_SQL = with_customers(
    """
, n AS (SELECT state_name, CAST(count(*) AS BIGINT) AS customer_count FROM customers
        WHERE state_name IS NOT NULL GROUP BY 1)
SELECT state_name, customer_count,
       CAST(row_number() OVER (ORDER BY customer_count DESC, state_name) AS INT) AS state_rank
FROM n
"""
)

AGE_HISTOGRAM_SQL = with_customers(
    """
, ages AS (SELECT CAST(age AS DOUBLE) AS age FROM shopper_rows WHERE age IS NOT NULL),
b AS (SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
             CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi FROM ages),
binned AS (
  SELECT least(greatest(CAST(floor((age - lo) / ((hi - lo) / 15)) AS INT) + 1, 1), 15) AS bin
  FROM ages, b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.i AS INT) AS bin, lo + (g.i - 1) * (hi - lo) / 15 AS lower, lo + g.i * (hi - lo) / 15 AS upper,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS customer_count
FROM range(1, 16) g(i) CROSS JOIN b LEFT JOIN counts ON counts.bin = g.i
"""
)

SPEND_BY_FEATURE_SQL = with_features(
    """
, pts AS (SELECT CAST(age AS DOUBLE) AS x, total_spent AS y FROM features),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM pts),
cells AS (
  SELECT least(greatest(CAST(floor((x - xl) / ((xh - xl) / 15)) AS INT) + 1, 1), 15) AS x_bin,
         least(greatest(CAST(floor((y - yl) / ((yh - yl) / 15)) AS INT) + 1, 1), 15) AS y_bin,
         xl, xh, yl, yh
  FROM pts, b
)
SELECT x_bin, y_bin, any_value(xl) + (x_bin - 1) * (any_value(xh) - any_value(xl)) / 15 AS x_lower,
       any_value(xl) + x_bin * (any_value(xh) - any_value(xl)) / 15 AS x_upper,
       any_value(yl) + (y_bin - 1) * (any_value(yh) - any_value(yl)) / 15 AS y_lower,
       any_value(yl) + y_bin * (any_value(yh) - any_value(yl)) / 15 AS y_upper,
       CAST(count(*) AS BIGINT) AS customer_count
FROM cells GROUP BY x_bin, y_bin
"""
)

SEGMENT_SALES_MATRIX_SQL = with_features(
    """
SELECT buyer_habit,
       CAST(sum(total_spent) FILTER (WHERE buyer_spending = 'heavy') AS DOUBLE) AS heavy,
       CAST(sum(total_spent) FILTER (WHERE buyer_spending = 'moderate') AS DOUBLE) AS moderate,
       CAST(sum(total_spent) FILTER (WHERE buyer_spending = 'light') AS DOUBLE) AS light
FROM features GROUP BY buyer_habit
"""
)

SEGMENT_REVENUE_SHARE_SQL = with_features(
    """
, s AS (SELECT buyer_habit_spend AS segment, CAST(count(*) AS BIGINT) AS customers,
               CAST(sum(total_spent) AS DOUBLE) AS revenue FROM features GROUP BY 1)
SELECT segment, customers, revenue, revenue / sum(revenue) OVER () AS share,
       CAST(row_number() OVER (ORDER BY revenue DESC, segment) AS INT) AS revenue_rank
FROM s
"""
)

PROMOTION_SHARE_BY_SEGMENT_SQL = with_features(
    """
, s AS (SELECT buyer_habit, buyer_spending, CAST(count(*) AS BIGINT) AS customers,
               CAST(sum(products_purchased) AS BIGINT) AS items,
               CAST(sum(both_on_sale_and_display + on_sale_only + on_display_only) AS BIGINT) AS promoted_items
        FROM features GROUP BY 1, 2)
SELECT *, CASE WHEN items = 0 THEN NULL ELSE promoted_items / items END AS promoted_share FROM s
"""
)

GENDER_SEGMENT_MIX_SQL = with_customers(
    """
, s AS (SELECT gender, buyer_habit, buyer_spending, CAST(count(*) AS BIGINT) AS customers
        FROM shopper_rows GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY gender) AS share_of_gender FROM s
"""
)

SPEND_DISTRIBUTION_SQL = with_features(
    """
SELECT 'count' AS statistic, CAST(count(total_spent) AS DOUBLE) AS value FROM features
UNION ALL SELECT 'min', min(total_spent) FROM features
UNION ALL SELECT 'max', max(total_spent) FROM features
UNION ALL SELECT 'mean', avg(total_spent) FROM features
UNION ALL SELECT 'stddev_pop', stddev_pop(total_spent) FROM features
UNION ALL SELECT 'p10', quantile_cont(total_spent, 0.1) FROM features
UNION ALL SELECT 'p25', quantile_cont(total_spent, 0.25) FROM features
UNION ALL SELECT 'p50', quantile_cont(total_spent, 0.5) FROM features
UNION ALL SELECT 'p75', quantile_cont(total_spent, 0.75) FROM features
UNION ALL SELECT 'p90', quantile_cont(total_spent, 0.9) FROM features
UNION ALL SELECT 'p99', quantile_cont(total_spent, 0.99) FROM features
"""
)

HIGH_SPENDERS_SQL = with_features(
    """
, t AS (SELECT quantile_cont(total_spent, 0.9) AS threshold FROM features)
SELECT customer_id, age, state_name, buyer_habit_spend, purchase_count, products_purchased, avg_spent,
       total_spent, CAST(threshold AS DOUBLE) AS threshold
FROM features, t WHERE total_spent > threshold
"""
)


def _feature_correlation_sql() -> str:
    cols = CORRELATION_FEATURES
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
                f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
                f"ELSE greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END "
                f"AS correlation FROM features"
            )
    return with_features("\n" + "\nUNION ALL\n".join(parts) + "\n")


FEATURE_CORRELATION_SQL = _feature_correlation_sql()

AGE_GROUP_SPEND_SQL = with_customers(
    """
, j AS (SELECT t.customer_id, t.total_price, CAST(floor(s.age / 10) * 10 AS INT) AS age_band
        FROM run_tx t JOIN shopper_rows s ON t.customer_id = s.customer_id WHERE s.age IS NOT NULL)
SELECT age_band, CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS total_amount, avg(total_price) AS avg_amount
FROM j GROUP BY age_band
"""
)

DEMOGRAPHIC_SPEND_SQL = with_customers(
    """
, j AS (SELECT t.customer_id, t.total_price, s.gender, CAST(floor(s.age / 10) * 10 AS INT) AS age_band
        FROM run_tx t JOIN shopper_rows s ON t.customer_id = s.customer_id)
SELECT gender, age_band, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS transactions,
       CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue,
       coalesce(sum(total_price), 0) / count(DISTINCT customer_id) AS revenue_per_buyer
FROM j GROUP BY gender, age_band
"""
)

_CUSTOMER_SALES_SQL = """
, per_cust AS (SELECT customer_id, count(*) AS transactions, sum(total_price) AS revenue
               FROM run_tx WHERE customer_id IS NOT NULL GROUP BY customer_id),
cs AS (SELECT c.customer_id, c.zip, c.state_name, p.transactions, p.revenue
       FROM customers c LEFT JOIN per_cust p ON c.customer_id = p.customer_id)
"""

ZIP_SALES_SQL = with_customers(
    _CUSTOMER_SALES_SQL
    + """
, z AS (SELECT zip, any_value(state_name) AS state_name, CAST(count(*) AS BIGINT) AS customers,
               CAST(count(transactions) AS BIGINT) AS buyers,
               CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
               CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
        FROM cs WHERE zip IS NOT NULL GROUP BY zip)
SELECT *, CAST(rank() OVER (ORDER BY round(revenue, 2) DESC) AS INT) AS revenue_rank FROM z
"""
)

STATE_SALES_SQL = with_customers(
    _CUSTOMER_SALES_SQL
    + """
, s AS (SELECT state_name, CAST(count(*) AS BIGINT) AS customers, CAST(count(transactions) AS BIGINT) AS buyers,
               CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
               CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
        FROM cs WHERE state_name IS NOT NULL GROUP BY state_name)
SELECT *, revenue / customers AS revenue_per_customer,
       CAST(rank() OVER (ORDER BY round(revenue, 2) DESC) AS INT) AS revenue_rank FROM s
"""
)

PEAK_PERIODS_SQL = with_customers(
    """
, g AS (
  SELECT 'weekday' AS grain, CAST(isodow(purchase_time) AS INT) AS period, total_price FROM run_tx
  WHERE purchase_time IS NOT NULL
  UNION ALL
  SELECT 'month', CAST(month(purchase_time) AS INT), total_price FROM run_tx WHERE purchase_time IS NOT NULL
), a AS (SELECT grain, period, CAST(count(*) AS BIGINT) AS transactions,
                CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue FROM g GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY grain ORDER BY transactions DESC) AS INT) AS period_rank FROM a
"""
)

DAILY_CALENDAR_SQL = with_customers(
    """
, d AS (SELECT CAST(purchase_time AS DATE) AS sale_date, count(*) AS transactions, sum(total_price) AS revenue
        FROM run_tx WHERE purchase_time IS NOT NULL GROUP BY 1),
b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM d),
cal AS (SELECT CAST(lo + INTERVAL (i) DAY AS DATE) AS sale_date, CAST(i + 1 AS INT) AS period
        FROM b, range(0, date_diff('day', lo, hi) + 1) r(i))
SELECT cal.sale_date, cal.period, CAST(coalesce(d.transactions, 0) AS BIGINT) AS transactions,
       CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue
FROM cal LEFT JOIN d ON cal.sale_date = d.sale_date
"""
)

PURCHASE_INTERVAL_SQL = with_customers(
    """
, t AS (SELECT customer_id, purchase_time,
               lag(purchase_time) OVER (PARTITION BY customer_id ORDER BY purchase_time, transaction_id) AS prev
        FROM run_tx WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchases, min(purchase_time) AS first_purchase,
       max(purchase_time) AS last_purchase,
       CASE WHEN count(*) > 1 THEN date_diff('second', min(purchase_time), max(purchase_time)) / 86400.0 / (count(*) - 1) END
         AS mean_gap_days,
       CASE WHEN count(*) > 1 THEN max(date_diff('second', prev, purchase_time)) / 86400.0 END AS max_gap_days
FROM t GROUP BY customer_id
"""
)

FIRST_PURCHASE_DEVIATION_SQL = with_customers(
    """
, t AS (SELECT customer_id, transaction_id, total_price,
               row_number() OVER (PARTITION BY customer_id ORDER BY purchase_time, transaction_id) AS rn,
               avg(total_price) OVER (PARTITION BY customer_id) AS mean_total
        FROM run_tx WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL AND total_price IS NOT NULL)
SELECT customer_id, transaction_id AS first_transaction_id, total_price AS first_total, mean_total,
       (total_price - mean_total) * (total_price - mean_total) AS deviation
FROM t WHERE rn = 1
"""
)
