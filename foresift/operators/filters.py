"""Declarative row filters for user-supplied search criteria."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, exists, lit


@dataclass(frozen=True)
class RowFilter:
    """Per-column criteria, combined with AND. A null never satisfies an inclusion and never triggers an exclusion.

    ``include``, ``exclude`` and the inclusive ranges in ``between`` apply to scalar columns. The ``has_`` criteria
    check that an array column contains all, any or none of the listed values, or an element with a listed suffix.
    """

    include: Mapping[str, Sequence] = field(default_factory=dict)
    exclude: Mapping[str, Sequence] = field(default_factory=dict)
    between: Mapping[str, tuple] = field(default_factory=dict)
    has_all: Mapping[str, Sequence] = field(default_factory=dict)
    has_any: Mapping[str, Sequence] = field(default_factory=dict)
    has_none: Mapping[str, Sequence] = field(default_factory=dict)
    has_ending: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def condition(self) -> Column:
        """Combine all criteria into a single predicate."""

        def contains_any(name: str, values: Sequence) -> Column:
            return exists(name, lambda element: element.isin(list(values)))

        def has_suffix(name: str, suffixes: Sequence[str]) -> Column:
            return exists(
                name,
                lambda element: reduce(
                    operator.or_, map(element.endswith, suffixes), lit(False)
                ),
            )

        inclusions = [
            *(col(name).isin(list(values)) for name, values in self.include.items()),
            *(col(name).between(*bounds) for name, bounds in self.between.items()),
            *(
                contains_any(name, [value])
                for name, values in self.has_all.items()
                for value in values
            ),
            *(contains_any(name, values) for name, values in self.has_any.items()),
            *(has_suffix(name, suffixes) for name, suffixes in self.has_ending.items()),
        ]
        exclusions = [
            *(col(name).isin(list(values)) for name, values in self.exclude.items()),
            *(contains_any(name, values) for name, values in self.has_none.items()),
        ]
        return reduce(
            operator.and_,
            [*inclusions, *(~cond.eqNullSafe(True) for cond in exclusions)],
            lit(True),
        )
