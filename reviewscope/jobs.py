"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables under ``tables_dir`` and returns its result as a
DataFrame. Some store intermediate results in the checkpoint folder when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.metrics import is_negative
from reviewscope.plans import analyses as A
from reviewscope.plans import (
    adjusted, catalog, classifier, cohorts, complaints, costs, estimates, fulfilment, geography, graph, ingest, mart, promises, quality, sellers_watch,
    significance)
from reviewscope.plans import relations as R
from reviewscope.plans import synthesis as D
from reviewscope.schema import LOAD_ORDER
from reviewscope.sources.store import materialize, replace_table
from reviewscope.sources.tables import Marketplace


def _m(spark: SparkSession, tables_dir: str) -> Marketplace:
    return Marketplace(spark, tables_dir)


# Shared relations

def latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's most recently answered review (NULL times last, ties to the smallest id), with rn = 1."""
    return R.latest_reviews(_m(spark, tables_dir).reviews)


def primary_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's payment type on its lowest payment sequence number."""
    return _m(spark, tables_dir).primary


def reviewed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders with their chosen review: the population of the trend and score analyses."""
    return _m(spark, tables_dir).reviewed


def delivery_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed delivered orders with a delivery date, their purchase month, gap and duration in days."""
    return _m(spark, tables_dir).facts


def on_time_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated reviewed orders delivered on or before the promised day: the outlier population."""
    return _m(spark, tables_dir).on_time


def order_seller_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each on-time reviewed order with each distinct seller of its items."""
    return _m(spark, tables_dir).seller_pairs


def order_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each on-time reviewed order with each distinct category label of its products."""
    return _m(spark, tables_dir).category_pairs


def payment_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated reviewed orders with their primary payment type; orders without payment drop out."""
    return _m(spark, tables_dir).paid


def zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One averaged location and sample count per zip code prefix."""
    return R.zip_centroids(_m(spark, tables_dir).geolocation)


def attach_customer_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with the centroid of its zip prefix; the row count is unchanged."""
    m = _m(spark, tables_dir)
    return R.attach_location(m.customers, "customer_zip_code_prefix", R.zip_centroids(m.geolocation))


def attach_seller_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller with the centroid of its zip prefix; the row count is unchanged."""
    m = _m(spark, tables_dir)
    return R.attach_location(m.sellers, "seller_zip_code_prefix", R.zip_centroids(m.geolocation))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count, price total and freight total per order."""
    return R.order_totals(_m(spark, tables_dir).items)


# Analyses

def monthly_negative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate by purchase month over a gap-free calendar of all order months."""
    m = _m(spark, tables_dir)
    return A.monthly_negative_rate(m.orders, m.reviewed)


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each review score among reviewed delivered orders."""
    return A.score_distribution(_m(spark, tables_dir).reviewed)


def negative_rate_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate by days early or late against the promised date."""
    return A.negative_rate_by_gap(_m(spark, tables_dir).facts)


def negative_rate_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate by days from purchase to delivery."""
    return A.negative_rate_by_duration(_m(spark, tables_dir).facts)


def monthly_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of late deliveries beside the negative-review rate."""
    return A.monthly_late_share(_m(spark, tables_dir).facts)


def state_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer states whose on-time negative rate exceeds 1.5 times the pooled on-time rate."""
    m = _m(spark, tables_dir)
    return A.state_outliers(m.on_time, m.customers)


def seller_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers whose on-time negative rate exceeds the seller mean by one sample deviation."""
    return A.seller_outliers(_m(spark, tables_dir).seller_pairs)


def category_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories whose on-time negative rate exceeds 1.5 times the distinct-order baseline."""
    return A.category_outliers(_m(spark, tables_dir).materialize("category_pairs").category_pairs)


def orders_missing_first_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders with no payment numbered 1."""
    m = _m(spark, tables_dir)
    return A.orders_missing_first_payment(m.orders, m.payments)


def orders_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders with no payment at all."""
    m = _m(spark, tables_dir)
    return A.orders_without_payment(m.orders, m.payments)


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each primary payment type among paid dated reviewed orders."""
    return A.payment_mix(_m(spark, tables_dir).paid)


def negative_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate per primary payment type, late orders included."""
    return A.negative_rate_by_payment(_m(spark, tables_dir).paid)


def average_gap_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean signed delivery gap per primary payment type."""
    return A.average_gap_by_payment(_m(spark, tables_dir).paid)


def payment_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment types whose on-time negative rate exceeds 1.5 times the paid on-time baseline."""
    return A.payment_outliers(_m(spark, tables_dir).paid)


def late_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per primary payment type over delivered dated orders, reviewed or not."""
    m = _m(spark, tables_dir)
    return A.late_share_by_payment(m.orders, m.primary)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buying persons with two or more delivered orders."""
    m = _m(spark, tables_dir)
    return A.repeat_purchase_rate(m.orders, m.customers)


def shared_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids attached to two or more orders."""
    return A.shared_review_ids(_m(spark, tables_dir).reviews)


# Combined calculations

def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products split into translated, untranslated and uncategorized."""
    m = _m(spark, tables_dir)
    return D.category_coverage(m.products, m.translation)


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of negative, neutral, positive and unscored reviews."""
    return D.score_bands(_m(spark, tables_dir).reviewed)


def delivery_signal_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivery signal, gap or duration, swings the negative rate further."""
    facts = _m(spark, tables_dir).materialize("facts").facts
    return D.delivery_signal_comparison(A.negative_rate_by_gap(facts), A.negative_rate_by_duration(facts))


def late_order_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery timing class's share of orders beside its share of negative reviews."""
    return D.late_order_concentration(_m(spark, tables_dir).facts)


def segment_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each evaluated state, category and payment type's rate as a multiple of its baseline."""
    m = _m(spark, tables_dir).materialize("facts", "category_pairs")
    return D.segment_lift(A.state_outliers(m.on_time, m.customers), A.category_outliers(m.category_pairs),
                          A.payment_outliers(m.paid))


def flagged_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time order volume behind each factor's flagged segments."""
    m = _m(spark, tables_dir).materialize("facts", "seller_pairs", "category_pairs", "paid")
    return D.flagged_impact(
        m.on_time, m.seller_pairs, m.category_pairs,
        A.state_outliers(m.on_time, m.customers), A.seller_outliers(m.seller_pairs),
        A.category_outliers(m.category_pairs), A.payment_outliers(m.paid))


def population_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders at each population the analyses use."""
    m = _m(spark, tables_dir)
    return D.population_funnel(m.orders, m.reviews, m.payments)


def min_volume_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluated and flagged sellers and categories at minimum volumes 10 and 30."""
    m = _m(spark, tables_dir).materialize("facts", "seller_pairs", "category_pairs")
    return D.min_volume_sensitivity(m.seller_pairs, m.category_pairs)


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three statements of the on-time negative baseline side by side."""
    m = _m(spark, tables_dir).materialize("facts", "category_pairs")
    return D.baseline_comparison(m.on_time, m.category_pairs, A.seller_outliers(m.seller_pairs))


def factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay, state, seller, category and payment type ranked by reach and peak rate."""
    m = _m(spark, tables_dir).materialize("facts", "category_pairs")
    return D.factor_ranking(
        A.negative_rate_by_gap(m.facts), m.facts, A.state_outliers(m.on_time, m.customers),
        A.seller_outliers(m.seller_pairs), A.category_outliers(m.category_pairs), A.payment_outliers(m.paid))


# Load checks over the stored tables

def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    m = _m(spark, tables_dir)
    return {s.name: m.table(s.name) for s in LOAD_ORDER}


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in every required column of the nine stored tables."""
    return quality.not_null_violations(_stored(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key values held by more than one row."""
    return quality.primary_key_violations(_stored(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values with no parent row over the seven declared references."""
    return quality.foreign_key_violations(_stored(spark, tables_dir))


def repair_orphan_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category translation completed with the categories products use but it lacks."""
    m = _m(spark, tables_dir)
    return quality.repair_orphan_categories(m.products, m.translation)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each of the nine stored tables."""
    return quality.table_row_counts(_stored(spark, tables_dir))


def encoding_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three comments containing the letter ã, to show accented text survived loading."""
    return quality.encoding_probe(_m(spark, tables_dir).reviews)


# Landing batches

def parse_landing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date and time text of a landing order batch parsed, with a count of failures."""
    return ingest.parse_landing_timestamps(_m(spark, tables_dir).table("landing_orders"))


def conform_landing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A landing order batch typed as stored orders, with the failing columns per row."""
    return ingest.conform_landing_orders(_m(spark, tables_dir).table("landing_orders"))


def conform_landing_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A landing review batch typed as stored reviews, with the failing columns per row."""
    return ingest.conform_landing_reviews(_m(spark, tables_dir).table("landing_reviews"))


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the streamed daily counts: reviews and negative reviews per answer day."""
    reviews = _m(spark, tables_dir).reviews.filter(F.col("review_answer_timestamp").isNotNull())
    return (reviews.dropDuplicates(["review_id", "order_id"])
                   .groupBy(F.col("review_answer_timestamp").cast("date").alias("day"))
                   .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(is_negative()).alias("negative_reviews"))
                   .orderBy("day"))


# Estimates, groups and prediction

def approx_distinct_buyers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying persons per customer state among delivered orders."""
    m = _m(spark, tables_dir)
    return estimates.approx_distinct_buyers_by_state(m.orders, m.customers)


def delivery_gap_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile delivery gap per customer state."""
    m = _m(spark, tables_dir)
    return estimates.delivery_gap_quantiles_by_state(m.orders, m.customers)


def linked_review_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders linked, directly or through chains, by shared review ids, with group id and size."""
    return graph.linked_review_order_groups(_m(spark, tables_dir).reviews)


def negative_review_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of dated reviewed orders for the negative-review model."""
    m = _m(spark, tables_dir)
    return classifier.negative_review_examples(m.facts, m.orders, m.customers, m.primary, m.items,
                                               m.products, m.translation)


def negative_review_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on orders before the split date and score the rest.

    With ``model_dir``, the fitted pipeline is stored there for reuse and the
    test ROC AUC is stored beside it in ``<model_dir>/metrics``.
    """
    examples = materialize(negative_review_examples(spark, tables_dir))
    model = classifier.train_negative_review_model(examples)
    scored = materialize(classifier.score_orders(model, examples))
    if model_dir:
        model.write().save(f"{model_dir}/pipeline")
        auc = classifier.test_auc(scored)
        spark.createDataFrame([(auc, scored.count())], "test_roc_auc double, scored_orders long") \
             .write.parquet(f"{model_dir}/metrics")
    return scored.select("order_id", "p_negative")


def negative_rate_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate by distance band between customer and farthest seller."""
    m = _m(spark, tables_dir)
    return geography.negative_rate_by_distance(m.facts, m.customers, m.sellers, m.items,
                                               R.zip_centroids(m.geolocation))


def negative_rate_by_freight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-review rate by freight share of the order value."""
    m = _m(spark, tables_dir)
    return costs.negative_rate_by_freight_share(m.facts, m.items)


def seller_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller with 30+ dated reviewed orders: late share beside negative and on-time negative rates."""
    m = _m(spark, tables_dir)
    return A.seller_late_share(m.facts, m.items)


def seller_state_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route (seller state to customer state) with 30+ dated reviewed orders: late share and negative rate."""
    m = _m(spark, tables_dir)
    return A.seller_state_late_share(m.facts, m.items, m.sellers, m.customers)


def repeat_buyer_negative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-order negative rate of repeat buyers, split by whether their first order was negative."""
    m = _m(spark, tables_dir)
    return A.repeat_buyer_negative_rate(m.reviewed, m.customers)


def cancellation_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders canceled or unavailable per customer state and purchase month."""
    m = _m(spark, tables_dir)
    return A.cancellation_share_by_state(m.orders, m.customers)


# Follow-up analyses

def seller_watch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers flagged month by month over the past twelve months: new, ongoing, cleared or unrated."""
    m = _m(spark, tables_dir)
    return sellers_watch.seller_watch_history(m.orders, m.facts, m.items)


def delivery_promise_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per month and state, beside the one that promises drawn from earlier deliveries would have had."""
    m = _m(spark, tables_dir)
    return promises.delivery_promise_backtest(m.orders, m.customers)


def open_order_late_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders under way with the chance that each misses its promised date, given the time it has taken so far."""
    m = _m(spark, tables_dir)
    return promises.open_order_late_risk(m.orders, m.customers)


def category_complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words that most set apart the negative comments on each flagged category."""
    m = _m(spark, tables_dir).materialize("category_pairs")
    return complaints.category_complaint_terms(m.category_pairs, m.reviews)


def profile_sql_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables and the latest reviews by name in SQL; rows, NULLs and distinct values of every column."""
    return catalog.profile_columns(spark, catalog.publish_tables(spark, tables_dir))


def cohort_retention_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers by month of first purchase: how many return in later months, and what they have spent so far."""
    m = _m(spark, tables_dir)
    return cohorts.cohort_retention_value(m.orders, m.customers, m.items)


def adjusted_factor_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative rate of each delivery class, state, payment type and category, raw and with the other factors held equal."""
    m = _m(spark, tables_dir)
    return adjusted.adjusted_factor_rates(adjusted.order_levels(m.paid, m.customers, m.orders, m.items, m.products, m.translation))


def carrier_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels that carriers take on and hold each day in each state, and how many of those taken on arrive late."""
    m = _m(spark, tables_dir)
    return fulfilment.carrier_load(m.orders, m.customers)


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late orders per month by who caused the delay: the seller, the carrier or both."""
    m = _m(spark, tables_dir)
    return fulfilment.late_delivery_causes(m.reviewed, m.items)


def undelivered_order_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative reviews of orders of every status, by the last step that the orders reached."""
    m = _m(spark, tables_dir)
    return fulfilment.undelivered_order_reviews(m.orders, m.reviews)


def segment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States, sellers, categories and payment types tested for more negative on-time orders than chance explains."""
    m = _m(spark, tables_dir).materialize("facts", "on_time", "seller_pairs", "category_pairs", "paid")
    states = m.on_time.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    return significance.segment_significance([
        significance.factor_segments("state", states, "customer_state", A.state_outliers(m.on_time, m.customers), several=False),
        significance.factor_segments("seller", m.seller_pairs, "seller_id", A.seller_outliers(m.seller_pairs), several=True),
        significance.factor_segments("category", m.category_pairs, "category", A.category_outliers(m.category_pairs), several=True),
        significance.factor_segments("payment_type", m.paid.filter("expectation_gap <= 0"), "payment_type", A.payment_outliers(m.paid), several=False)])


def order_mart(spark: SparkSession, tables_dir: str, mart_dir: str) -> DataFrame:
    """One wide row per order, stored at ``mart_dir`` in place of an earlier one."""
    m = _m(spark, tables_dir)
    replace_table(mart.order_mart(m.orders, m.customers, m.items, m.payments, m.reviews, m.products, m.translation), mart_dir)
    return spark.read.parquet(mart_dir)
