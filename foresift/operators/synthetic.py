"""Generate synthetic test tables from a column spec. Values are derived by hashing the seed, column name and row ID."""

import json
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    date_add,
    floor,
    initcap,
    left,
    lit,
    md5,
    regexp_replace,
    rtrim,
    sequence,
    transform,
    when,
)

from foresift.functions.draws import uniform, uniform_below

CONSONANTS = "bdfgklmnprstvz"
VOWELS = "aeiou"
MIN_WORD_SYLLABLES = 2


@dataclass(frozen=True)
class _ColumnSampler:
    """Deterministic source of independent random samples for one column."""

    seed: int
    name: str

    def uniform(self, stream: str = "value") -> Column:
        return uniform(self.seed, f"{self.name}/{stream}", "row_id")

    def below(self, bound: int, stream: str = "value", *positions: Column) -> Column:
        return uniform_below(
            bound, self.seed, f"{self.name}/{stream}", "row_id", *positions
        )

    def letter(self, alphabet: str, stream: str, *positions: Column) -> Column:
        return lit(alphabet).substr(
            (self.below(len(alphabet), stream, *positions) + 1).cast("int"), lit(1)
        )

    def word(self, position: Column) -> Column:
        letters = (
            self.letter(VOWELS if i % 2 else CONSONANTS, f"letter {i}", position)
            for i in range(6)
        )
        return left(
            concat(*letters),
            ((self.below(3, "syllables", position) + 1) * MIN_WORD_SYLLABLES).cast(
                "int"
            ),
        )


def _generate_bool(draws: _ColumnSampler) -> Column:
    return draws.uniform() < 0.5


def _generate_int(
    draws: _ColumnSampler, min_value: int = 0, max_value: int = 100
) -> Column:
    _require(min_value <= max_value, "min_value is above max_value")
    fits_int = -(2**31) <= min_value and max_value < 2**31
    return (draws.below(max_value - min_value + 1) + min_value).cast(
        "int" if fits_int else "long"
    )


def _generate_float(
    draws: _ColumnSampler, min_value: float = 0.0, max_value: float = 1.0
) -> Column:
    _require(min_value <= max_value, "min_value is above max_value")
    return draws.uniform() * (max_value - min_value) + min_value


def _generate_choice(
    draws: _ColumnSampler, values: Sequence, weights: Sequence[float] | None = None
) -> Column:
    weights = [1] * len(values) if weights is None else weights
    _require(
        len(weights) == len(values) > 0,
        f"there are {len(weights)} weights for {len(values)} values",
    )
    _require(min(weights) >= 0 < sum(weights), "weights must not be negative or all 0")
    sample = draws.uniform() * sum(weights)
    choice = when(lit(False), values[0])
    for value, cumulative_weight in zip(values, accumulate(weights)):
        choice = choice.when(sample < cumulative_weight, value)
    return choice.otherwise(values[-1])


def _generate_str(
    draws: _ColumnSampler, length: int = 8, characters: str = string.ascii_lowercase
) -> Column:
    _require(length > 0 and bool(characters), "it needs a length and characters")
    return array_join(
        transform(
            sequence(lit(1), lit(length)),
            lambda i: draws.letter(characters, "letter", i),
        ),
        "",
    )


def _generate_word(draws: _ColumnSampler) -> Column:
    return draws.word(lit(0))


def _generate_name(draws: _ColumnSampler) -> Column:
    return initcap(
        concat_ws(
            " ", draws.word(lit(0)), concat(draws.word(lit(1)), draws.word(lit(2)))
        )
    )


def _text(draws: _ColumnSampler, length: int = 20) -> Column:
    _require(length > 0, "it needs a length")
    target_length = (draws.below(length, "length") + 1).cast("int")
    word_positions = sequence(
        lit(0), floor(target_length / (2 * MIN_WORD_SYLLABLES + 1))
    )
    return rtrim(
        left(array_join(transform(word_positions, draws.word), " "), target_length)
    )


def _generate_date(draws: _ColumnSampler, start_date: str, end_date: str) -> Column:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    _require(start <= end, "start_date is after end_date")
    return date_add(lit(start), draws.below((end - start).days + 1).cast("int"))


def _generate_uuid(draws: _ColumnSampler) -> Column:
    digest = md5(concat_ws("/", lit(draws.seed), lit(draws.name), "row_id"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )


def _generate_id(draws: _ColumnSampler, start: int = 1) -> Column:
    return col("row_id") + (start - 1)


GENERATORS = {
    "bool": _generate_bool,
    "int": _generate_int,
    "float": _generate_float,
    "list": _generate_choice,
    "str": _generate_str,
    "word": _generate_word,
    "name": _generate_name,
    "text": _text,
    "date": _generate_date,
    "uuid": _generate_uuid,
    "id": _generate_id,
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _generate_column(
    name: str, datatype: str, options: str | None, seed: int
) -> Column:
    try:
        _require(
            datatype in GENERATORS,
            f"{datatype!r} is not one of the data types {sorted(GENERATORS)}",
        )
        settings = dict(json.loads(options or "{}"))
        draws = _ColumnSampler(seed, name)
        null_probability = settings.pop("null_probability", 0)
        _require(0 <= null_probability <= 1, "null_probability lies between 0 and 1")
        value = GENERATORS[datatype](draws, **settings)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"Cannot generate the column {name!r}: {exc}") from exc
    return (
        when(draws.uniform("null") >= null_probability, value)
        if null_probability
        else value
    ).alias(name)


def generate_table(
    spark: SparkSession, column_specs: Iterable[Mapping], num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate a table with ``row_id`` from 1 to ``num_rows`` and one column per entry in ``column_specs``.

    Each entry has a ``name``, a ``datatype`` and JSON ``options``. The options are the keyword arguments of the data
    type's function in ``GENERATORS``, plus ``null_probability``.
    """
    columns = [
        _generate_column(spec["name"], spec["datatype"], spec["options"], seed)
        for spec in column_specs
    ]
    return spark.range(1, num_rows + 1).toDF("row_id").select("row_id", *columns)
