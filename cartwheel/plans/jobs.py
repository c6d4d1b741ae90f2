"""Batch jobs over a folder of raw store tables.

Each job takes a Spark session and the folder holding the raw Parquet tables
(``shoppers``, ``product_catalog``, ``store_transactions``,
``store_transaction_details``, ``postal_codes``, ``first_name_lines``,
``last_name_lines``) and returns its result as a DataFrame. Jobs that save
tables write them under a fresh folder of the session's shared work area.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import affinity, audit, baskets, behaviour, campaigns, catalog, cube, mix, reports, sampling
from cartwheel.operators.features import customer_features
from cartwheel.sources.raw import RawTables
from cartwheel.sources.runs import LatestRun, latest_run_scan as _latest_run_scan, run_inventory


def raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def latest_run(r: RawTables) -> LatestRun:
    return LatestRun(r.store_transactions, r.store_transaction_details)


def features(r: RawTables, persist: bool = True) -> DataFrame:
    """The feature table of the latest run, kept for the several passes a report makes."""
    df = customer_features(r.shoppers, r.product_catalog, r.store_transactions, r.store_transaction_details, r.postal_codes)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df


# ---------------------------------------------------------------- catalogue and profiles


def promoted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.promoted_products(raw(spark, tables_dir).product_catalog)


def unpromoted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unpromoted_products(raw(spark, tables_dir).product_catalog)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts(raw(spark, tables_dir).product_catalog)


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gender_counts(raw(spark, tables_dir).shoppers)


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return reports.state_counts(r.shoppers, r.postal_codes)


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_histogram(raw(spark, tables_dir).shoppers)


def gender_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gender_segment_mix(raw(spark, tables_dir).shoppers)


# ---------------------------------------------------------------- feature-table reports


def customer_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed straight from the raw tables, without saving it."""
    return features(raw(spark, tables_dir), persist=False)


def spend_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_by_feature(features(raw(spark, tables_dir)))


def segment_sales_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_sales_matrix(features(raw(spark, tables_dir), persist=False))


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_revenue_share(features(raw(spark, tables_dir), persist=False))


def promotion_share_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_share_by_segment(features(raw(spark, tables_dir), persist=False))


def spend_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_distribution(features(raw(spark, tables_dir)))


def high_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_spenders(features(raw(spark, tables_dir)))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feature_correlation(features(raw(spark, tables_dir), persist=False))


def bootstrap_segment_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.bootstrap_segment_spend(features(raw(spark, tables_dir)))


# ---------------------------------------------------------------- transaction reports


def purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_interval(latest_run(raw(spark, tables_dir)))


def first_purchase_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_purchase_deviation(latest_run(raw(spark, tables_dir)))


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return mix.category_ranking(latest_run(r), r.product_catalog)


def payment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.payment_ranking(latest_run(raw(spark, tables_dir)))


def age_group_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return reports.age_group_spend(r.shoppers, latest_run(r))


def demographic_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return reports.demographic_spend(r.shoppers, latest_run(r))


def zip_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return reports.zip_sales(r.shoppers, r.postal_codes, latest_run(r))


def state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return reports.state_sales(r.shoppers, r.postal_codes, latest_run(r))


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_periods(latest_run(raw(spark, tables_dir)))


def daily_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_calendar(latest_run(raw(spark, tables_dir)))


# ---------------------------------------------------------------- baskets


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_totals(latest_run(raw(spark, tables_dir)))


def basket_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_total_reconciliation(latest_run(raw(spark, tables_dir)))


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_lines(latest_run(raw(spark, tables_dir)))


def budget_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return baskets.budget_selection(r.shoppers, r.product_catalog, latest_run(r))


# ---------------------------------------------------------------- sampling


def weighted_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartwheel.operators.features import distinct_shoppers

    return sampling.weighted_assignment(distinct_shoppers(raw(spark, tables_dir).shoppers))


def campaign_effect(spark: SparkSession, tables_dir: str, start: str = campaigns.CAMPAIGN_START) -> DataFrame:
    """What the campaign of :func:`weighted_assignment` changed in spend since ``start``, against the holdout."""
    return campaigns.campaign_effect(latest_run(raw(spark, tables_dir)), weighted_assignment(spark, tables_dir), start)


def sample_with_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return sampling.sample_with_replacement(r.shoppers, latest_run(r))


def rebalance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.rebalance_sample(raw(spark, tables_dir).product_catalog)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.stratified_split(features(raw(spark, tables_dir)))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = stratified_split(spark, tables_dir)
    return sampling.stratified_folds(split.where(~split["is_test"]))


# ---------------------------------------------------------------- runs and audits


def run_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return run_inventory(r.store_transactions, r.store_transaction_details)


def latest_run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return _latest_run_scan(r.store_transactions, r.store_transaction_details)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir)
    return audit.key_violations(
        [
            ("shoppers", "customer_id", r.shoppers),
            ("product_catalog", "product_id", r.product_catalog),
            ("store_transactions", "transaction_id", r.store_transactions),
            ("postal_codes", "zip", r.postal_codes),
        ]
    )


# ---------------------------------------------------------------- stores, snapshots and saved runs


def store_load(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Load the newest complete run into the store of ``results_dir``, by default a fresh folder; row counts per store table."""
    from cartwheel.plans.results import results_folder
    from cartwheel.sources.store import store_load as load

    return load(raw(spark, tables_dir), results_folder(spark, results_dir).store.path)


def store_cleaning(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the raw tables of all runs into ``output_dir``, by default a fresh folder, and account for every row."""
    from cartwheel.session import new_workspace
    from cartwheel.sources.cleaning import clean_store

    r = raw(spark, tables_dir)
    tables = (r.shoppers, r.product_catalog, r.store_transactions, r.store_transaction_details)
    return clean_store(*tables, output_dir or new_workspace(spark, "cleaning"))


def customer_feature_snapshot(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Build the feature table, save it as a new snapshot in ``results_dir``, by default a fresh folder, and return the saved rows."""
    from cartwheel.plans.results import results_folder
    from cartwheel.sources.snapshots import latest_features_scan as scan
    from cartwheel.sources.snapshots import save_feature_snapshot

    path = results_folder(spark, results_dir).features_dir
    version = save_feature_snapshot(features(raw(spark, tables_dir), persist=False), path)
    return scan(spark, path, version).drop("snapshot_id")


def latest_features_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the feature table twice, then read back only the newest snapshot."""
    from cartwheel.session import new_workspace
    from cartwheel.sources.snapshots import latest_features_scan as scan
    from cartwheel.sources.snapshots import save_feature_snapshot

    path = new_workspace(spark, "features") + "/feature_snapshots"
    feats = features(raw(spark, tables_dir))
    save_feature_snapshot(feats, path)
    save_feature_snapshot(feats, path)
    return scan(spark, path)


def run_checkpoint_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the newest run in batches of 1,000 transactions and report them; called again with the same folder, it resumes."""
    from cartwheel.session import new_workspace
    from cartwheel.sources.batches import BatchedRunWriter

    r = raw(spark, tables_dir)
    writer = BatchedRunWriter(spark, output_dir or new_workspace(spark, "runs"))
    return writer.written_batches(writer.save(r.store_transactions, r.store_transaction_details))


def transactions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every saved transaction row into an empty keyed table, twice, and return the table."""
    from cartwheel.schemas import STORE_TRANSACTIONS
    from cartwheel.session import new_workspace
    from cartwheel.sources.merge import KeyedTable

    table = KeyedTable(spark, new_workspace(spark, "merge") + "/transactions", STORE_TRANSACTIONS, "transaction_id")
    rows = raw(spark, tables_dir).store_transactions
    table.merge(rows)
    table.merge(rows)
    return table.read()


def reference_lists_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the name lists and postal codes into lookup tables and return their entries."""
    from cartwheel.session import new_workspace
    from cartwheel.sources.reference_lists import import_reference_lists

    r = raw(spark, tables_dir)
    return import_reference_lists(
        r.first_name_lines, r.last_name_lines, r.postal_codes, new_workspace(spark, "lookups")
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by every combination of month, state, gender, age band and segment, to feed interactive charts."""
    r = raw(spark, tables_dir)
    return cube.sales_cube(latest_run(r), r.shoppers, r.postal_codes)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy in later months."""
    return behaviour.cohort_retention(latest_run(raw(spark, tables_dir)))


def spending_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of customers between spending tiers from month to month."""
    return behaviour.spending_tier_changes(latest_run(raw(spark, tables_dir)))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, baskets, buyers and revenue of every catalogue product."""
    r = raw(spark, tables_dir)
    return behaviour.product_sales(latest_run(r), r.product_catalog)


# ---------------------------------------------------------------- products bought together


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs of the newest run's baskets with confidence and lift, for placement and bundles."""
    r = raw(spark, tables_dir)
    return affinity.bought_together(latest_run(r), r.product_catalog)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten products for each customer that buyers of their products also buy."""
    r = raw(spark, tables_dir)
    return affinity.product_recommendations(latest_run(r), r.product_catalog)


# ---------------------------------------------------------------- sketches


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartwheel.operators import sketches

    return sketches.approx_spend_quantiles(latest_run(raw(spark, tables_dir)))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartwheel.operators import sketches

    return sketches.approx_daily_distinct_customers(latest_run(raw(spark, tables_dir)))


# ---------------------------------------------------------------- joins and exchange files


def purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartwheel.operators.features import purchase_lines as lines

    r = raw(spark, tables_dir)
    return lines(latest_run(r), r.product_catalog)


def customer_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers once each with the padded zip and its state (null when no postal code matches)."""
    from cartwheel.operators.features import customers_with_state

    r = raw(spark, tables_dir)
    return customers_with_state(r.shoppers, r.postal_codes)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer table as headed CSV and read it back with its schema, keeping leading zeros."""
    from cartwheel.session import new_workspace
    from cartwheel.sources.csv import csv_scan, csv_sink
    from cartwheel.sources.store import CUSTOMERS

    path = new_workspace(spark, "csv") + "/customers"
    csv_sink(customer_state_lookup(spark, tables_dir), path)
    return csv_scan(spark, path, CUSTOMERS)


def csv_store_load(spark: SparkSession, tables_dir: str, run_id: int = 2, results_dir: str | None = None) -> DataFrame:
    """Export the raw tables as CSV, load the store from these files for one run, and profile every loaded column."""
    from cartwheel.plans.results import results_folder
    from cartwheel.sources.csv import CsvTables, csv_sink
    from cartwheel.sources.store import store_load as load
    from cartwheel.sources.store import store_profile

    r, results = raw(spark, tables_dir), results_folder(spark, results_dir)
    names = ("shoppers", "product_catalog", "store_transactions", "store_transaction_details", "postal_codes")
    paths = {name: f"{results.path}/csv/{name}" for name in names}
    for name, path in paths.items():
        csv_sink(getattr(r, name), path)
    load(CsvTables(spark, paths), results.store.path, run_id)
    return store_profile(results.store)


# ---------------------------------------------------------------- feature blocks


def _block(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from cartwheel.operators import features as feature_blocks

    r = raw(spark, tables_dir)
    return getattr(feature_blocks, name)(latest_run(r), r.product_catalog)


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _block(spark, tables_dir, "purchase_frequency")


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _block(spark, tables_dir, "category_mix")


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _block(spark, tables_dir, "payment_mix")


def promotion_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _block(spark, tables_dir, "promotion_mix")
