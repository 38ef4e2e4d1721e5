"""Helpers for user-written SQL feature scripts, defined as SQL UDFs that Spark can inline and optimise.

The UDFs are scalar. Two aggregate macros work with any grouping: ``count_values(item)`` builds a map of value counts
and ``sum_counts(counts)`` merges such maps. Both use partial aggregation, so a group may have any number of rows.
Counts are exact, and a group with more than ``MAX_DISTINCT`` distinct inputs raises an error. Selecting from
``counts_by(table, key, item)`` has no cardinality limit, because it pre-aggregates before collecting into a map.
"""

import re

from pyspark.sql import SparkSession

from foresift.functions.text import MISSING_CATEGORY, TOKEN_PATTERN

COUNT_MAP_TYPE = "MAP<STRING, BIGINT>"
COUNT_ARRAY_TYPE = "ARRAY<STRUCT<item: STRING, count: BIGINT>>"
MAX_DISTINCT = 1_000_000

HELPERS = {
    "stable_round(x DOUBLE) RETURNS DOUBLE": "round(x, 12)",
    "category_label(item STRING) RETURNS STRING": f"coalesce(item, '{MISSING_CATEGORY}')",
    "tokens(body STRING) RETURNS ARRAY<STRING>": f"regexp_extract_all(lower(body), r'{TOKEN_PATTERN}', 0)",
    f"value_counts(items ARRAY<STRING>) RETURNS {COUNT_MAP_TYPE}": f"""
        transform(
            array(sort_array(transform(items, item -> coalesce(item, '{MISSING_CATEGORY}')))),
            labels -> transform(
                array(filter(transform(labels, (label, at) -> at), at -> NOT labels[at] <=> get(labels, at + 1))),
                ends -> map_from_entries(
                    transform(ends, (at, run) -> struct(labels[at], bigint(at - coalesce(get(ends, run - 1), -1))))
                )
            )[0]
        )[0]""",
    f"merge_counts(maps ARRAY<{COUNT_MAP_TYPE}>) RETURNS {COUNT_MAP_TYPE}": f"""
        aggregate(
            array_compact(maps),
            CAST(map() AS {COUNT_MAP_TYPE}),
            (merged, counts) -> map_zip_with(merged, counts, (label, a, b) -> coalesce(a, 0) + coalesce(b, 0))
        )""",
    f"top_key(counts {COUNT_MAP_TYPE}) RETURNS STRING": """
        array_min(transform(map_entries(counts), entry -> struct(-entry.value AS rarity, entry.key AS label))).label""",
    f"counts_entropy(counts {COUNT_MAP_TYPE}) RETURNS DOUBLE": """
        aggregate(
            filter(map_values(counts), n -> n > 0),
            struct(0D AS total, 0D AS weighted),
            (sums, n) -> struct(sums.total + n AS total, sums.weighted + n * ln(n) AS weighted),
            sums -> abs(ln(sums.total) - try_divide(sums.weighted, sums.total))
        )""",
    f"counts_json(counts {COUNT_MAP_TYPE}) RETURNS STRING": "to_json(map_from_entries(sort_array(map_entries(counts))))",
    f"counts_total(counts {COUNT_MAP_TYPE}) RETURNS BIGINT": "aggregate(map_values(counts), 0L, (total, n) -> total + n)",
    "strict_day(written STRING) RETURNS DATE": r"""
        IF(written RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z', try_cast(written AS DATE), NULL)""",
    f"_whole_tally(tally {COUNT_ARRAY_TYPE}, n_rows BIGINT) RETURNS {COUNT_ARRAY_TYPE}": f"""
        IF(
            aggregate(tally.count, 0L, (total, n) -> total + n) = n_rows,
            tally,
            raise_error('A group has over {MAX_DISTINCT} different values. Count them with counts_by.')
        )""",
    f"_summed_tally(tally {COUNT_ARRAY_TYPE}) RETURNS {COUNT_MAP_TYPE}": f"""
        transform(
            array(sort_array(flatten(transform(tally, one -> transform(
                map_entries(from_json(one.item, '{COUNT_MAP_TYPE}')),
                entry -> struct(entry.key AS label, coalesce(entry.value, 0) * one.count AS n)
            ))))),
            terms -> transform(
                array(filter(transform(terms, (term, i) -> i), i -> NOT terms[i].label <=> get(terms, i + 1).label)),
                ends -> map_from_entries(transform(ends, (at, run) -> struct(
                    terms[at].label,
                    aggregate(sequence(coalesce(get(ends, run - 1) + 1, 0), at), 0L, (total, i) -> total + terms[i].n)
                )))
            )[0]
        )[0]""",
}
# Spark's frequent-items sketch is exact up to its capacity. Beyond that, its counts no longer sum to the row count.
_VALUE_COUNTS_TEMPLATE = (
    f"_whole_tally(approx_top_k({{}}, {MAX_DISTINCT}, {MAX_DISTINCT}), count(*))"
)
AGGREGATES = {
    "count_values": "map_from_entries("
    + _VALUE_COUNTS_TEMPLATE.format(f"coalesce(string(@), '{MISSING_CATEGORY}')")
    + ")",
    "sum_counts": "_summed_tally("
    + _VALUE_COUNTS_TEMPLATE.format(
        f"coalesce(to_json(CAST(@ AS {COUNT_MAP_TYPE})), '{{}}')"
    )
    + ")",
}
_IDENTIFIER_PATTERN = r"\s*([\w.]+|`[^`]+`)\s*"
# Match string literals and quoted identifiers too, so that macro expansion skips their contents.
_QUOTED_PATTERN = r"""\br'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COUNTS_BY_RE = re.compile(
    rf"{_QUOTED_PATTERN}|\bcounts_by\({_IDENTIFIER_PATTERN},{_IDENTIFIER_PATTERN},{_IDENTIFIER_PATTERN}(?:,{_IDENTIFIER_PATTERN})?\)",
    re.IGNORECASE,
)
_PARENTHESIS_RE = re.compile(
    rf"{_QUOTED_PATTERN}|(?:\b({'|'.join(AGGREGATES)})\s*)?\(|\)", re.IGNORECASE
)


def expand_counts_by(statement: str) -> str:
    """Expand each ``counts_by(table, key, item[, weight])`` into a subquery with one ``counts`` map per ``key``.

    Item counts or weights are pre-aggregated before ``collect_list``, so a key may have any number of rows.
    """

    def build_subquery(match: re.Match) -> str:
        table, key, item, weight = match.groups()
        if table is None:
            return match[0]
        label_expr = f"coalesce(string({item}), '{MISSING_CATEGORY}')"
        counts_query = f"SELECT {key}, {label_expr} AS _label, bigint(sum({weight or 1})) AS _n FROM {table} GROUP BY ALL"
        map_expr = "map_from_entries(collect_list(struct(_label, _n))) AS counts"
        return f"(SELECT {key}, {map_expr} FROM ({counts_query}) GROUP BY ALL)"

    return _COUNTS_BY_RE.sub(build_subquery, statement)


def expand_aggregates(statement: str) -> str:
    """Expand each call to a macro in ``AGGREGATES``. The argument may be any SQL expression."""
    suffix_stack = []

    def expand_token(token: re.Match) -> str:
        if token[0].endswith("("):
            prefix, suffix = (
                AGGREGATES[token[1].lower()].split("@") if token[1] else "()"
            )
            suffix_stack.append(suffix)
            return prefix
        return suffix_stack.pop() if token[0] == ")" and suffix_stack else token[0]

    return _PARENTHESIS_RE.sub(expand_token, statement)


def register_sql_helpers(spark: SparkSession) -> None:
    """Register the helpers as temporary SQL functions in the session."""
    for signature, body in HELPERS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
