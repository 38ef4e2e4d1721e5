"""Tests for shuffle volume, scan counts and task sizes as the data or cluster grows."""

from foresift.operators.point_in_time import history
from foresift.operators.point_in_time.discovery import (
    FeatureSwitches,
    Relationship,
    discover_features,
)
from foresift.operators.point_in_time.history import Lookback
from foresift.operators.point_in_time.medians import window_medians
from foresift.operators.skew import MIN_HOT_ROWS, MIN_HOT_ROWS_SETTING
from foresift.plans.lending import recipe
from foresift.plans.quality.profiles import data_quality_report, run_quality_report
from foresift.plans.retail.baskets import build_order_history_features
from foresift.sources.locations import Location
from foresift.sources.tables import read_table
from foresift.sources.workspace import glob_paths, scratch, session_setting, store
from tests.event_log import recorded
from tests.support import data_dir


def test_hot_key_shuffle_volume_is_stable_as_partition_count_grows(spark):
    orders = spark.range(21_000, numPartitions=2).selectExpr(
        "id AS o_orderkey",
        "1L AS o_custkey",
        "timestamp_seconds(id % 700 * 86400) AS o_orderdate",
    )
    line_items = orders.selectExpr(
        "o_orderkey AS l_orderkey",
        "o_orderkey % 50 AS l_partkey",
        "1D AS l_extendedprice",
        "o_orderdate AS l_shipdate",
    )

    def count_shuffled_rows(num_partitions: int) -> int:
        with (
            session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
            session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            session_setting(spark, MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)),
            recorded(spark) as recording,
        ):
            assert (
                len(build_order_history_features(orders, line_items).toArrow())
                == 21_000
            )
        return recording.shuffled_rows

    assert 21_000 < count_shuffled_rows(64) < 1.3 * count_shuffled_rows(4) < 500_000


def test_quality_report_scans_its_input_four_times(spark):
    with recorded(spark) as recording:
        data_quality_report(spark, data_dir("sf0.001")).collect()
    assert (
        sum("loan_profiles.parquet" in operator for operator in recording.operators)
        == 4
    )


def test_quality_report_does_not_shuffle_ids_or_free_text(spark, tmp_path):
    source, output = (
        Location("parquet", f"{tmp_path}/{name}") for name in ("rows", "report")
    )
    note_expr = "CASE id % 100 WHEN 0 THEN 'Call back' WHEN 1 THEN 'call  back' WHEN 2 THEN id || ';' ELSE hex(id) END"
    source.overwrite(
        spark.range(30_000, numPartitions=2).selectExpr("id", f"{note_expr} AS note")
    )
    with recorded(spark) as recording:
        report = run_quality_report(spark, source, output, ["id"]).collect()
    # Duplicate detection still shuffles one hash per row.
    assert recording.shuffled_rows < 31_000
    counts = {
        row.check_name: row.n_rows for row in report if row.check_name != "format"
    }
    assert counts == {
        "special_character": 300,
        "double_space": 300,
        "text_variant": 300,
    }


def test_scratch_deletes_only_files_stored_in_its_scope(spark):
    before_df = store(spark.range(1))
    with scratch(spark):
        scratch_df = store(before_df)
    after_df = store(before_df)
    assert [
        bool(glob_paths(spark, df.inputFiles()[0]))
        for df in (before_df, scratch_df, after_df)
    ] == [True, False, True]


def measure_discovery_shuffle(
    spark, switches: FeatureSwitches, days: int = 365
) -> float:
    """Return shuffled rows per event for 100 customers with weekly events and one with 5,000 on a single day."""
    events = spark.range(8000, numPartitions=2).selectExpr(
        "if(id < 3000, id % 100, -1) AS customer",
        "date_from_unix_date(int(if(id < 3000, id DIV 100 * 7, 0))) AS day",
        *(
            f"if(id < 3000, {expr}, NULL) AS v{i}"
            for i, expr in enumerate(["sqrt(id)", "id % 7", "hex(id % 13)"])
        ),
    )
    cutoffs = store(events.selectExpr("customer", "day + 1 AS at").distinct())
    relationship = Relationship(
        "events",
        {"customer": "customer"},
        time_column="day",
        lookbacks=[Lookback.days(days)],
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        recorded(spark) as recording,
    ):
        features = discover_features(
            cutoffs, "at", {"events": events}, [relationship], switches
        ).toArrow()
    assert (
        sum(features[f"events_n_{days}d"].to_pylist())
        == 100 * sum(min(n, days // 7) for n in range(31)) + 5000
    )
    return recording.shuffled_rows / 8000


def test_events_are_not_reshuffled_for_each_overlapping_window(spark):
    one_category = FeatureSwitches.only("record_count", "most_frequent")
    three_categories = FeatureSwitches.only(
        "record_count", "most_frequent", "day", "day_of_week"
    )
    assert measure_discovery_shuffle(
        spark, three_categories
    ) < 1.05 * measure_discovery_shuffle(spark, one_category, days=7)


def make_active_borrower_tables(num_customers: int) -> dict[str, list[dict]]:
    """Build tables with one loan per customer and a transaction on each of the nine preceding days."""
    return {
        "loans": [
            {
                "loan_id": customer_id,
                "customer_id": customer_id,
                "loan_date": "2023-03-10",
            }
            for customer_id in range(num_customers)
        ],
        "loan_transactions": [
            {
                "customer_id": customer_id,
                "txn_date": f"2023-03-0{day}",
                "amount": 100.0 + day,
            }
            for customer_id in range(num_customers)
            for day in range(1, 10)
        ],
    }


def test_category_feature_task_count_scales_with_transactions(
    spark, tables_dir, monkeypatch
):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100, raising=False)
    features = recipe.loan_category_features(
        spark, tables_dir(**make_active_borrower_tables(700))
    )
    task_assignments = features.selectExpr(
        "loan_id", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        task_assignments["loan_id"].nunique() == 700
        and task_assignments.groupby("task")["loan_id"].nunique().max() < 30
    )


def test_multi_column_skewness_with_value_counts_needs_no_extra_shuffle(spark):
    skewness_switches = FeatureSwitches.only(
        "record_count", "numeric_skewness", "summarized_counts"
    )
    sum_switches = FeatureSwitches.only(
        "record_count", "numeric_sum", "summarized_counts"
    )
    assert measure_discovery_shuffle(
        spark, skewness_switches
    ) < 1.05 * measure_discovery_shuffle(spark, sum_switches)


def test_medians_use_same_task_size_as_other_features(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100, raising=False)
    input_dir = tables_dir(**make_active_borrower_tables(700))
    loans, transactions = (
        read_table(spark, input_dir, name) for name in ("loans", "loan_transactions")
    )
    medians = window_medians(
        recipe.build_transaction_history(loans, transactions, recipe.LOOKBACKS),
        ["amount"],
    )
    task_assignments = medians.selectExpr(
        "amount_median_30d", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        list(task_assignments["amount_median_30d"]) == [105.0] * 700
        and task_assignments["task"].value_counts().max() < 30
    )
