"""Structured Streaming jobs over saved transaction rows and item lines.

Sources are Parquet folders read as file streams (new files are new input);
all restart state lives in each query's checkpoint folder. Sinks are either
append-only Parquet tables or keyed tables updated per micro-batch, where a
replayed micro-batch rewrites the same rows and so never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import PRODUCT_CATALOG, STORE_TRANSACTION_DETAILS, STORE_TRANSACTIONS
from cartwheel.session import broadcast_if_small
from cartwheel.sources.merge import KeyedTable
from cartwheel.sources.versioned import VersionedTable

# Rows may arrive this long after their purchase time and still count in their day.
LATENESS = "5 days"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream, in arrival (file) order.

    The table may be a folder of part files or a single file, which Spark only streams through its folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{tables_dir}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------- first arrival of each transaction


def dedup_transactions(stream: DataFrame) -> DataFrame:
    """Each transaction_id once, at its first arrival; the key state is kept so any later copy is dropped."""
    return stream.dropDuplicates(["transaction_id"])


def run_transaction_dedup(stream: DataFrame, out_dir: str) -> DataFrame:
    """Append first arrivals to the Parquet table ``out_dir/transactions``; returns that table."""
    spark = stream.sparkSession
    writer = dedup_transactions(stream).writeStream.format("parquet").option("path", out_dir + "/transactions")
    _run(writer.outputMode("append"), out_dir + "/_checkpoints/dedup")
    return spark.read.schema(STORE_TRANSACTIONS).parquet(out_dir + "/transactions")


# ---------------------------------------------------------------- running totals per customer

CUSTOMER_TOTALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("avg_spent", T.DoubleType()),
        T.StructField("last_purchase_time", T.TimestampNTZType()),
    ]
)


def customer_totals(stream: DataFrame, run_id: int = 3) -> DataFrame:
    """Running purchase count, spend, mean spend and last purchase per customer of one run."""
    return (
        dedup_transactions(stream.where(F.col("run_id") == run_id))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("total_price").alias("total_spent"),
            F.avg("total_price").alias("avg_spent"),
            F.max("purchase_time").alias("last_purchase_time"),
        )
    )


def run_customer_totals(stream: DataFrame, out_dir: str, run_id: int = 3) -> DataFrame:
    """Keep ``out_dir/customer_totals`` updated in place per customer; returns the table."""
    spark = stream.sparkSession
    table = KeyedTable(spark, out_dir + "/customer_totals", CUSTOMER_TOTALS, "customer_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = customer_totals(stream, run_id).writeStream.outputMode("update").foreachBatch(upsert)
    _run(writer, out_dir + "/_checkpoints/customer_totals")
    return table.read()


# ---------------------------------------------------------------- daily revenue with late rows

DAILY_REVENUE = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def daily_revenue(stream: DataFrame, run_id: int = 3, lateness: str = LATENESS) -> DataFrame:
    """Transactions and revenue per purchase date; rows up to ``lateness`` late still count.

    The watermark lets Spark drop the state of a day (and of its transaction
    ids) once the stream has passed the day's end by more than the lateness.
    """
    rows = stream.where((F.col("run_id") == run_id) & F.col("purchase_time").isNotNull())
    # Watermarks need a zoned timestamp; days still come from the zone-free purchase_time.
    timed = rows.withColumn("event_time", F.col("purchase_time").cast("timestamp"))
    once = timed.withWatermark("event_time", lateness).dropDuplicates(["transaction_id", "event_time"])
    return once.groupBy(F.to_date("purchase_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue")
    )


def run_daily_revenue(stream: DataFrame, out_dir: str, run_id: int = 3) -> DataFrame:
    spark = stream.sparkSession
    table = KeyedTable(spark, out_dir + "/daily_revenue", DAILY_REVENUE, "sale_date")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = daily_revenue(stream, run_id).writeStream.outputMode("update").foreachBatch(upsert)
    _run(writer, out_dir + "/_checkpoints/daily_revenue")
    return table.read()


# ---------------------------------------------------------------- per-customer purchase features

FEATURE_TOTALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("spent", T.DoubleType()),
        T.StructField("priced", T.LongType()),
        T.StructField("items", T.LongType()),
        T.StructField("promoted_items", T.LongType()),
    ]
)


def transaction_events(tx_stream: DataFrame, line_stream: DataFrame, catalog: DataFrame, run_id: int = 3) -> DataFrame:
    """Transaction rows and item lines of one run as one event stream keyed by transaction_id."""
    tx = tx_stream.where(F.col("run_id") == run_id).select(
        "transaction_id", F.lit(True).alias("is_tx"), "customer_id", "total_price",
        F.lit(None).cast("string").alias("line_key"), F.lit(None).cast("boolean").alias("in_catalog"),
        F.lit(None).cast("boolean").alias("promoted"),
    )
    cat = catalog.select(
        "product_id", F.lit(True).alias("in_catalog"),
        (F.coalesce("on_sale", F.lit(False)) | F.coalesce("on_display", F.lit(False))).alias("promoted"),
    )
    key = F.concat_ws(
        "|", *[F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in ["product_id", "product_price", "product_sale", "product_display"]]
    )
    lines = (
        line_stream.where(F.col("run_id") == run_id)
        .join(broadcast_if_small(cat), "product_id", "left")
        .select(
            "transaction_id", F.lit(False).alias("is_tx"), F.lit(None).cast("long").alias("customer_id"),
            F.lit(None).cast("double").alias("total_price"), key.alias("line_key"),
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), F.coalesce("promoted", F.lit(False)).alias("promoted"),
        )
    )
    return tx.unionByName(lines)


def transaction_histories(events: DataFrame) -> DataFrame:
    """All events so far of each transaction that a micro-batch touches, with the time ``now`` of that batch.

    Spark's own aggregation keeps the events as its state. Each carries the
    time of the batch that brought it, which a replayed batch keeps.
    """
    event = F.struct("is_tx", "customer_id", "total_price", "line_key", "in_catalog", "promoted", "arrived")
    return events.withColumn("arrived", F.current_timestamp()).groupBy("transaction_id").agg(F.collect_list(event).alias("events")).withColumn("now", F.current_timestamp())


def feature_deltas(histories: DataFrame) -> DataFrame:
    """The change of each touched customer's totals: what its transactions add up to now, less what they did before the batch."""
    versions = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("events")),
        F.struct(F.lit(-1).alias("sign"), F.filter("events", lambda e: e["arrived"] != F.col("now")).alias("events")),
    )
    rows = histories.select("transaction_id", F.inline(versions)).select("transaction_id", "sign", F.inline("events"))
    seen = rows.groupBy("transaction_id", "sign", "is_tx", "line_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in ["customer_id", "total_price", "in_catalog", "promoted"]]
    )
    transaction = Window.partitionBy("transaction_id", "sign")
    seen = seen.withColumn("copies", F.max(F.when(F.col("is_tx"), F.col("n"))).over(transaction))
    seen = seen.withColumn("customer_id", F.max("customer_id").over(transaction)).where("copies > 0 and customer_id is not null")
    sign, times = F.col("sign"), F.col("sign") * F.ceil(F.col("n") / F.col("copies"))
    priced = F.col("is_tx") & F.col("total_price").isNotNull() & ~F.isnan("total_price")

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return seen.groupBy("customer_id").agg(
        total(F.col("is_tx"), sign).alias("purchases"),
        total(priced, sign * F.col("total_price")).alias("spent"),
        total(priced, sign).alias("priced"),
        total(F.col("in_catalog"), times).alias("items"),
        total(F.col("in_catalog") & F.col("promoted"), times).alias("promoted_items"),
    )


def run_feature_upsert(events: DataFrame, out_dir: str) -> DataFrame:
    """Add each micro-batch's deltas into the keyed table ``out_dir/customer_features``; returns the features.

    The table is versioned by micro-batch id, so a micro-batch replayed after
    a restart finds its version committed and is not added twice.
    """
    spark = events.sparkSession
    table = VersionedTable(spark, out_dir + "/customer_features", FEATURE_TOTALS)

    def add(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:015d}"
        if table.has_version(version):
            return
        base = table.read() if table.latest_version() is not None else spark.createDataFrame([], FEATURE_TOTALS)
        merged = base.unionByName(feature_deltas(batch)).groupBy("customer_id").agg(
            *[F.sum(c).alias(c) for c in ["purchases", "spent", "priced", "items", "promoted_items"]]
        )
        table.write(merged.where(F.col("purchases") != 0), version)

    _run(transaction_histories(events).writeStream.outputMode("update").foreachBatch(add), out_dir + "/_checkpoints/features")
    if table.latest_version() is None:
        return spark.createDataFrame([], "customer_id bigint, purchase_count bigint, total_spent double, products_purchased bigint, promoted_items bigint")
    return table.read().select(
        "customer_id",
        F.col("purchases").cast("long").alias("purchase_count"),
        F.when(F.col("priced") > 0, F.col("spent")).alias("total_spent"),
        F.col("items").cast("long").alias("products_purchased"),
        F.col("promoted_items").cast("long"),
    )


def stream_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    tx = stream_table(spark, tables_dir, "store_transactions", STORE_TRANSACTIONS)
    lines = stream_table(spark, tables_dir, "store_transaction_details", STORE_TRANSACTION_DETAILS)
    catalog = spark.read.schema(PRODUCT_CATALOG).parquet(f"{tables_dir.rstrip('/')}/product_catalog.parquet")
    return tx, lines, catalog


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)

_RUN3_TX_SQL = """
WITH tx AS (
  SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(purchase_time) AS purchase_time,
         any_value(total_price) AS total_price, count(*) AS copies
  FROM store_transactions WHERE run_id = 3 GROUP BY transaction_id
)
"""

STREAMING_CUSTOMER_TOTALS_SQL = (
    _RUN3_TX_SQL
    + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_count, sum(total_price) AS total_spent,
       avg(total_price) AS avg_spent, max(purchase_time) AS last_purchase_time
FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)

STREAMING_DAILY_REVENUE_SQL = (
    _RUN3_TX_SQL
    + """
SELECT CAST(purchase_time AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS transactions,
       CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue
FROM tx WHERE purchase_time IS NOT NULL GROUP BY 1
"""
)

STREAMING_FEATURE_UPSERT_SQL = (
    _RUN3_TX_SQL
    + """
, lines AS (
  SELECT transaction_id, product_id, count(*) AS n
  FROM store_transaction_details WHERE run_id = 3
  GROUP BY transaction_id, product_id, product_price, product_sale, product_display
), items AS (
  SELECT t.customer_id, CAST(ceil(l.n / t.copies) AS BIGINT) AS w,
         coalesce(c.on_sale, false) OR coalesce(c.on_display, false) AS promoted
  FROM lines l JOIN tx t ON l.transaction_id = t.transaction_id
  JOIN product_catalog c ON l.product_id = c.product_id
  WHERE t.customer_id IS NOT NULL
), per_item AS (
  SELECT customer_id, sum(w) AS products_purchased, sum(CASE WHEN promoted THEN w ELSE 0 END) AS promoted_items
  FROM items GROUP BY customer_id
), per_tx AS (
  SELECT customer_id, count(*) AS purchase_count, sum(total_price) AS total_spent
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, CAST(p.purchase_count AS BIGINT) AS purchase_count, p.total_spent,
       CAST(coalesce(i.products_purchased, 0) AS BIGINT) AS products_purchased,
       CAST(coalesce(i.promoted_items, 0) AS BIGINT) AS promoted_items
FROM per_tx p LEFT JOIN per_item i ON p.customer_id = i.customer_id
"""
)
