"""Generate dirty copies of the test tables that preserve only their declared constraints.

Injects nulls into nullable columns, replaces numbers and strings with edge cases, duplicates rows, and skews the data
so that one hot key has a third of the rows. All edge-case values are synthetic.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_STRINGS = (
    "",
    " ",
    "  Two  Spaces ",
    "ÉCOLE été",
    "漢字 😀 text",
    'a;"b",\nc\\',
    "2023-1-5",
    "2023-03-04\n",
    "All",
    "OTHER",
    "12345",
)
EDGE_CASE_FLOATS = (NAN, NAN, INFINITY, -INFINITY, 0.0, -0.0, -3.5, 1.0)
EDGE_CASE_INTEGERS = (0, -1, 2, 100, 101)

# Non-nullable columns by table. For tables in UNIQUE_KEY_TABLES, the first column listed is the unique key.
NON_NULLABLE_COLUMNS = {
    "loans": ["loan_id", "customer_id"],
    "loan_profiles": ["customer_id"],
    "loan_transactions": [],
    "flights": ["flight_id"],
    "store_demand": [
        "store_sku",
        "week_start",
        "series_type",
        "sku",
        "store",
        "store_region",
    ],
    "demand_forecasts": ["store_sku", "week_start", "run_name", "forecast_point"],
    "marketing_weeks": ["market_id", "week_start"],
    "policies": ["policy_id", "effective_date"],
    "prediction_log": [
        "request_id",
        "deployment_id",
        "model_name",
        "received_at",
        "status_code",
        "ts",
    ],
    "ml_assets": ["asset_id", "asset_type"],
    "support_posts": ["post_id", "author_id", "created_at"],
    "agent_events": ["event_id", "chat_id", "event_type", "message_id", "ts"],
    "offer_choices": ["offer_id", "respondent_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "events": ["event_id"],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
    "pages": ["page_id"],
    "labels": ["doc_id"],
    "conversations": ["conv_id"],
}
UNIQUE_KEY_TABLES = (
    "loans",
    "policies",
    "ml_assets",
    "support_posts",
    "customer",
    "orders",
    "documents",
    "embeddings",
    "pages",
    "labels",
)
SKEWED_COLUMNS = {
    "loans": ["customer_id"],
    "loan_transactions": ["customer_id"],
    "flights": ["carrier_code", "origin_airport"],
    "policies": ["vehicle_make", "longitude", "latitude"],
    "prediction_log": ["deployment_id", "model_name", "username"],
    "ml_assets": ["project_id"],
    "agent_events": ["chat_id"],
    "orders": ["o_custkey"],
    "lineitem": ["l_orderkey"],
    "embeddings": ["embedding"],
    "conversations": ["conv_id"],
}
# Queries on these tables compute statistical moments without filtering out infinities, which DuckDB rejects.
FINITE_VALUE_TABLES = ("loan_profiles", "loan_transactions")


def _inject_edge_case(
    value, dtype: pa.DataType, floats: tuple, rng: random.Random, rate: float = 0.03
):
    if value is None or rng.random() < rate:
        return None
    if pa.types.is_struct(dtype):
        return {
            field.name: _inject_edge_case(value[field.name], field.type, floats, rng)
            for field in dtype
        }
    if pa.types.is_list(dtype):
        entries = [
            _inject_edge_case(
                entry, dtype.value_type, floats, rng, min(rate, 0.1 / len(value))
            )
            for entry in value
        ]
        return entries[: rng.randrange(3)] if rng.random() < rate else entries
    if rng.random() >= rate:
        return value
    if pa.types.is_timestamp(dtype):
        return value + timedelta(seconds=rng.uniform(0, 86_400))
    choices = {
        pa.types.is_string: EDGE_CASE_STRINGS,
        pa.types.is_floating: floats,
        pa.types.is_integer: EDGE_CASE_INTEGERS,
    }
    return next(
        (
            rng.choice(values)
            for matches_type, values in choices.items()
            if matches_type(dtype)
        ),
        value,
    )


def write_dirty_tables(source_dir: str, target_dir: Path, seed: int = 0) -> None:
    """Write dirty copies of the tables in ``source_dir`` to ``target_dir``."""
    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table, rng = pq.read_table(f"{source_dir}/{name}.parquet"), random.Random(
            f"{seed}/{name}"
        )
        floats = tuple(
            x
            for x in EDGE_CASE_FLOATS
            if name not in FINITE_VALUE_TABLES or abs(x) != INFINITY
        )
        rows = table.to_pylist()
        hot_keys = {
            column: (
                1 if column == "customer_id" else table[column].drop_null()[0].as_py()
            )
            for column in SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            # Seed from the row's content so that duplicate rows stay identical.
            row_rng = random.Random(f"{seed}/{row}")
            row.update(hot_keys if row_rng.random() < 1 / 3 else {})
            row.update(
                {
                    f.name: _inject_edge_case(row[f.name], f.type, floats, row_rng)
                    for f in table.schema
                    if f.name not in non_nullable
                }
            )
        if name not in UNIQUE_KEY_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
