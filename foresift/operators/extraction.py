"""Extraction of JSON embedded in LLM responses and web pages."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    try_element_at,
    try_parse_json,
    when,
)

from foresift.functions import ColumnOrName

CODE_FENCE = "```"
# Matches the first bracketed span, provided it is an object with no nested braces.
FLAT_OBJECT_PATTERN = r"\A[^\[{]*+(\{[^{}]*+\})"
JSON_LD_TYPE_PATTERN = r"""\stype\s*=\s*["']?application/ld\+json(?=["'\s>])"""
JSON_LD_SCRIPT_PATTERN = (
    rf"(?is)<script(?:\s[^>]*?)?{JSON_LD_TYPE_PATTERN}[^>]*>(.*?)</script\s*>"
)


def _iter_json_candidates(text: str) -> Iterator[str]:
    trimmed = text.strip()
    if trimmed.startswith(CODE_FENCE):
        yield trimmed.removeprefix(CODE_FENCE).removeprefix("json").removesuffix(
            CODE_FENCE
        )
    for opening, closing in ("{}", "[]"):
        start, depth = text.find(opening), 0
        for bracket in (
            re.compile(f"[\\{opening}\\{closing}]").finditer(text, start)
            if start >= 0
            else ()
        ):
            depth += 1 if bracket[0] == opening else -1
            if depth == 0:
                yield text[start : bracket.end()]
                break


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_first_json(text: str) -> str | None:
    """Return the first valid candidate, re-serialized with duplicate keys removed and floats clamped to double range."""
    for candidate in _iter_json_candidates(text):
        try:
            value = json.loads(
                candidate,
                parse_constant=_reject_json_constant,
                parse_float=lambda n: max(min(float(n), 1e308), -1e308),
            )
        except (ValueError, RecursionError):
            continue
        if isinstance(value, (dict, list)):
            return json.dumps(value)
    return None


def recover_json(text: ColumnOrName) -> Column:
    """Extract the JSON object or array from a response as a JSON string, or null if there is none.

    Candidates are tried in order: the contents of a leading code fence, the first balanced braces, and the first
    balanced square brackets. Regular expressions cannot balance brackets, so this uses a Python UDF. Texts with no
    brackets, or whose first brackets hold a valid flat object, are handled in the JVM and not sent to Python.
    """

    @arrow_udf("string")
    def extract_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                response and _extract_first_json(response)
                for response in texts.to_pylist()
            ],
            pa.string(),
        )

    candidate = regexp_extract(text, FLAT_OBJECT_PATTERN, 1)
    flat_json = when(try_parse_json(candidate).isNotNull(), candidate)
    is_resolved = flat_json.isNotNull() | ~regexp_like(text, lit(r"[\[{]"))
    return coalesce(
        flat_json,
        extract_json_udf(
            when(~is_resolved, col(text) if isinstance(text, str) else text)
        ),
    )


def extract_last_json_ld(html: ColumnOrName) -> Column:
    """Return the content of a page's last ``application/ld+json`` script element, or null if there is none."""
    return try_element_at(
        regexp_extract_all(html, lit(JSON_LD_SCRIPT_PATTERN), 1), lit(-1)
    )
