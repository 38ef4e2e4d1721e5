"""Multilabel basket targets, and features from each customer's order and line item history."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    datediff,
    desc,
    lit,
    sort_array,
    struct,
)

from foresift.catalog import job
from foresift.functions.numeric import finite_or_default
from foresift.operators.point_in_time.categories import window_variety
from foresift.operators.point_in_time.history import History, Lookback
from foresift.operators.point_in_time.moments import window_statistics
from foresift.operators.skew import salted_join
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

HISTORY_LOOKBACK = Lookback.days(31, 1)


@job
def basket_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    products: int = 500,
) -> DataFrame:
    """Label each order with a JSON array of the frequently ordered products among its line items."""
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .selectExpr("l_orderkey AS o_orderkey", "l_partkey")
        .dropna()
    )
    top_products = (
        line_items.groupBy("l_partkey")
        .count()
        .orderBy(desc("count"), "l_partkey")
        .limit(products)
    )
    counts = (
        line_items.join(broadcast(top_products), "l_partkey", "left_semi")
        .groupBy("o_orderkey", "l_partkey")
        .count()
    )
    baskets = counts.groupBy("o_orderkey").agg(
        sort_array(collect_list(struct("l_partkey", "count"))).alias("counts"),
        F.sum("count").alias("entries"),
    )
    products_expr = "flatten(transform(counts, product -> array_repeat(product.l_partkey, int(product.count))))"
    labelled = (
        read_table(spark, data_dir, "orders")
        .join(baskets, "o_orderkey", "left")
        .selectExpr(
            "o_orderkey",
            "o_custkey",
            "to_date(o_orderdate) AS order_day",
            f"coalesce(to_json({products_expr}), '[]') AS products",
            "coalesce(entries, 0) AS n_products",
        )
    )
    return save_table(
        labelled, f"{resolve_job_folder(spark, output_dir)}/basket_labels"
    )


def build_order_history_features(
    orders: DataFrame, line_items: DataFrame, lookback: Lookback = HISTORY_LOOKBACK
) -> DataFrame:
    """For each order, aggregate the customer's orders, products, prices and shipping times over ``lookback``."""
    orders = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    order_history = History(
        points=orders,
        events=orders,
        keys=["o_custkey"],
        cutoff="o_orderdate",
        event_time="o_orderdate",
        lookbacks=[lookback],
        step=timedelta(minutes=1),
    ).narrowed()
    line_prices = line_items.select(
        col("l_orderkey").alias("o_orderkey"),
        "l_partkey",
        finite_or_default("l_extendedprice").alias("price"),
        "l_shipdate",
    )
    line_events = salted_join(line_prices, order_history.events, ["o_orderkey"]).select(
        "o_custkey",
        "o_orderdate",
        "l_partkey",
        "price",
        datediff("l_shipdate", "o_orderdate").alias("ship_days"),
        lit(1).alias("lines"),
    )
    # Union order and line item events, so orders without line items are counted and one pass aggregates both.
    order_events = order_history.events.select(
        "o_custkey", "o_orderdate", lit(0).alias("lines")
    )
    history = replace(
        order_history,
        events=materialize(line_events).unionByName(
            order_events, allowMissingColumns=True
        ),
    )

    suffix = lookback.label
    measures = {"price": ["avg", "skewness", "kurtosis"], "ship_days": ["avg"]}
    stat_cols = [
        f"{measure}_{name}"
        for measure, statistics in measures.items()
        for name in statistics
    ]
    numeric_stats = window_statistics(
        history, {"lines": ["sum"], **measures}
    ).selectExpr(
        *history.point_columns,
        f"n_{suffix} - lines_sum_{suffix} AS n_orders",
        f"lines_sum_{suffix} AS n_lines",
        *(f"{name}_{suffix} AS {name}" for name in stat_cols),
    )
    product_stats = window_variety(history, {"product": array("l_partkey")}).selectExpr(
        *history.point_columns, "n_unique AS n_products", "most_frequent AS top_product"
    )
    count_cols = ["n_orders", "n_lines", "n_products"]
    return history.attach(numeric_stats, product_stats, zero=count_cols).select(
        "o_orderkey", *count_cols, "top_product", *stat_cols
    )


@job
def basket_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer purchase history features for each order, over the 30 days ending the day before the order."""
    return build_order_history_features(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
