"""Check UDTFs and count-map aggregates in user SQL scripts against Python reference implementations."""

import json
import math
import re
from collections import Counter

from foresift.cli import main
from foresift.functions.sql_helpers import expand_aggregates, register_sql_helpers
from foresift.functions.text import MISSING_CATEGORY
from foresift.plans.exchange.scripts import sql_script_aggregates
from foresift.sources.workspace import session_setting
from tests.event_log import recorded
from tests.support import assert_rows_equal, read_pandas_table, parse_dates_strict

USER_FUNCTIONS = """
import pyarrow as pa
from pyspark.sql.functions import arrow_udtf

@arrow_udtf(returnType="shop int, record int")
class records:
    best = 0

    def eval(self, rows):
        for row in rows.to_pylist():
            if row["sales"] > self.best:
                self.best = row["sales"]
                yield pa.table({"shop": [row["shop"]], "record": [self.best]})
"""


def test_sessionization_matches_reference_across_arrow_batches(spark, rough_dir):
    transactions = read_pandas_table(rough_dir, "loan_transactions")
    transactions = (
        transactions.assign(day=parse_dates_strict(transactions["txn_date"]))
        .dropna(subset=["customer_id", "day"])
        .sort_values("day")
    )
    is_new_session = transactions.groupby("customer_id")["day"].diff().dt.days > 30
    expected = []
    for (customer_id, session_id), session_txns in transactions.groupby(
        [
            "customer_id",
            is_new_session.groupby(transactions["customer_id"]).cumsum() + 1,
        ]
    ):
        description_counts = Counter(
            session_txns["description"].fillna(MISSING_CATEGORY)
        )
        token_counts = Counter(
            re.findall(r"\w{2,}", " ".join(session_txns["account_id"].dropna()).lower())
        )
        most_frequent = min(
            description_counts, key=lambda name: (-description_counts[name], name)
        )
        entropy = -sum(
            n / len(session_txns) * math.log(n / len(session_txns))
            for n in description_counts.values()
        )
        aggregates = (
            json.dumps(description_counts),
            most_frequent,
            entropy,
            json.dumps(token_counts),
            token_counts.total(),
        )
        expected.append(
            (
                int(customer_id),
                session_id,
                session_txns["day"].min().date(),
                len(session_txns),
                *aggregates,
            )
        )
    assert max(row[1] for row in expected) > 2
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_rows_equal(sql_script_aggregates(spark, rough_dir), expected)


def test_script_handles_empty_input(spark, tables_dir):
    assert sql_script_aggregates(spark, tables_dir(loan_transactions=[])).count() == 0


def test_count_maps_are_partially_aggregated_before_shuffle_with_rollup(spark):
    register_sql_helpers(spark)
    statement = """
        SELECT odd, 'count_values(', count(*), counts_json(COUNT_VALUES (nullif(left(')', int(id % 3)), 'x'))),
            counts_json(sum_counts(IF(id % 4 = 0, NULL, map('a', id % 2, r'\\', 2))))
        FROM (SELECT id, id % 2 AS odd FROM range(0, 60000, 1, 4)) GROUP BY ROLLUP (odd)"""
    expected = [
        (0, 10_000, 0, 30_000),
        (1, 10_000, 30_000, 60_000),
        (None, 20_000, 30_000, 90_000),
    ]
    with recorded(spark) as recording:
        actual = spark.sql(expand_aggregates(statement)).collect()
    expected_maps = (
        (odd, n, map(json.dumps, [{"": n, ")": 2 * n}, {"a": a, "\\": b}]))
        for odd, n, a, b in expected
    )
    assert_rows_equal(
        actual,
        [
            (odd, "count_values(", 3 * n, *json_maps)
            for odd, n, json_maps in expected_maps
        ],
    )
    assert recording.shuffled_rows == 12


def test_count_maps_are_exact_for_high_cardinality_and_empty_input(spark):
    register_sql_helpers(spark)
    statement = expand_aggregates(
        "SELECT count_values(id % 30000), sum_counts(map('n', id)) FROM range(?)"
    )
    assert spark.sql(statement, [0]).first() == ({}, {})
    value_counts, totals = spark.sql(statement, [40_000]).first()
    assert value_counts == Counter(
        str(n % 30_000) for n in range(40_000)
    ) and totals == {"n": sum(range(40_000))}


def test_script_calls_user_defined_table_function(spark, tmp_path):
    udtf_call = "records(TABLE(SELECT shop, week, sales FROM weeks) PARTITION BY shop ORDER BY week)"
    files = {"own.py": USER_FUNCTIONS, "own.sql": f"SELECT * FROM {udtf_call}"}
    for name, content in {
        **files,
        "weeks.csv": "shop,week,sales\n1,3,9\n1,1,5\n2,1,0\n1,2,4\n3,1,2\n",
    }.items():
        (tmp_path / name).write_text(content)
    io_args = [
        "--input",
        f"weeks=csv:{tmp_path}/weeks.csv",
        "--output",
        f"parquet:{tmp_path}/out",
    ]
    main(
        [
            "--show",
            "0",
            "script",
            f"{tmp_path}/own.sql",
            "--functions",
            f"{tmp_path}/own.py",
            *io_args,
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(1, 5), (1, 9), (3, 2)])
