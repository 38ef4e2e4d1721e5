"""Regularised generalised linear models over numeric and categorical features, scored with column expressions.

Categorical features may have any cardinality. Their level effects are fitted jointly with all other features and stored
in a lookup table that is joined to the input. Scoring needs no model runtime, never returns null, and can report the
feature that contributed most to each prediction.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    exp,
    lit,
    log,
    sqrt,
    struct,
)

from foresift.functions import constant, quoted
from foresift.functions.numeric import sum_columns, sigmoid
from foresift.functions.text import category_label
from foresift.models.backfitting import DENSE_LEVELS, fit_effects
from foresift.operators.skew import salted_join
from foresift.sources.tables import save_table
from foresift.sources.workspace import is_write_complete, materialize_with_size_stats

logger = logging.getLogger(__name__)

MAX_DEVIATIONS = 4.0
LEVEL_SCHEMA = "feature string, level string, share double, effect double"


@dataclass(frozen=True)
class Term:
    """A model term over a standardised ``column``, which holds a numeric feature or a categorical level's effect.

    Missing values are imputed with the mean, and outliers are clipped to ``limit`` standard deviations from it.
    """

    feature: str
    column: str
    mean: float
    deviation: float
    limit: float
    weight: float = 0.0

    @property
    def is_category(self) -> bool:
        """Whether the column holds level effects."""
        return self.column != self.feature

    def standardised(self) -> Column:
        """Return the term's column of the design matrix."""
        z = f"coalesce(nanvl((double({quoted(self.column)}) - {self.mean!r}D) / {self.deviation!r}D, 0D), 0D)"
        return F.expr(
            f"greatest(least({z}, double('{self.limit}')), double('{-self.limit}'))"
        )

    def effect(self) -> Column:
        """Return the term's contribution to the linear predictor, relative to an average row."""
        return self.standardised() * self.weight


def _join_level_value(
    df: DataFrame, levels_df: DataFrame, feature: str, value: Column, output_col: str
) -> DataFrame:
    """Look up each row's level of ``feature`` in ``levels_df`` and add ``value`` as ``output_col``."""
    lookup_df = levels_df.filter(col("feature") == feature).select(
        col("level").alias("_level"), value.alias(output_col)
    )
    keyed_df = df.withColumn(
        "_level", category_label(col(quoted(feature)).cast("string"))
    )
    return salted_join(keyed_df, lookup_df, ["_level"], "left").drop("_level")


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM that predicts a probability (``binomial``) or a positive mean (``poisson`` and ``gamma``).

    ``levels`` follows ``LEVEL_SCHEMA``, or is None if there are no categorical features. Null is treated as its own
    level, and unseen levels have no effect.
    """

    family: str
    inputs: Sequence[str]
    intercept: float
    terms: Sequence[Term] = ()
    levels: DataFrame | None = None

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add a level effect column for each categorical term."""
        for term in self.terms:
            if term.is_category:
                df = _join_level_value(
                    df, self.levels, term.feature, col("effect"), term.column
                )
        return df

    def predictor(self) -> Column:
        """Return the linear predictor. Requires the columns added by :meth:`with_effects`."""
        return sum_columns(term.effect() for term in self.terms) + self.intercept

    def transform(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted mean as ``output_col``, and the ``top_feature`` with the largest absolute contribution."""
        categorical_terms = [term for term in self.terms if term.is_category]
        df = self.with_effects(df)
        predictor = self.predictor()
        contributions = [
            struct(F.abs(term.effect()).alias("size"), lit(term.feature).alias("name"))
            for term in self.terms
        ]
        outputs = {
            output_col: (
                sigmoid(predictor) if self.family == "binomial" else exp(predictor)
            ),
            "top_feature": (
                array_max(array(*contributions))["name"]
                if contributions
                else lit(self.inputs[0])
            ),
        }
        return df.withColumns(outputs).drop(
            *(term.column for term in categorical_terms)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels as a table, then the remaining fields as one line of JSON."""
        if self.levels is not None:
            save_table(self.levels, f"{path}.levels")
        metadata = {
            **vars(self),
            "terms": list(map(asdict, self.terms)),
            "levels": self.levels is not None,
        }
        spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.mode(
            "overwrite"
        ).text(path)
        logger.info(
            "Saved a %s model with %d terms to %s", self.family, len(self.terms), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        if not is_write_complete(spark, path):
            raise FileNotFoundError(f"There is no saved model at {path}.")
        metadata = json.loads(spark.read.text(path).first()[0])
        levels_df = (
            spark.read.schema(LEVEL_SCHEMA).parquet(f"{path.rstrip('/')}.levels")
            if metadata["levels"]
            else None
        )
        return cls(
            **{
                **metadata,
                "terms": [Term(**term) for term in metadata["terms"]],
                "levels": levels_df,
            }
        )


def shrunk_effect(
    label_sum: Column, weight: Column, prior_mean: float, shrinkage: float
) -> Column:
    """Return a group's log-odds ratio against ``prior_mean``, smoothed with ``shrinkage`` pseudo-observations."""
    smoothed_mean = (label_sum + shrinkage * prior_mean) / (weight + shrinkage)
    return log(smoothed_mean / (1 - smoothed_mean) * (1 - prior_mean) / prior_mean)


@dataclass(frozen=True)
class Design:
    """A design matrix: training ``rows`` with ``_label``, ``_weight`` and a column for each of the ``terms``.

    Constant features are excluded. ``rising`` lists the indices of terms whose coefficients must be non-negative.
    """

    rows: DataFrame
    n: int
    mean: float
    mean_weight: float
    label_varies: bool
    terms: Sequence[Term] = ()
    rising: Sequence[int] = ()

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        max_deviations: float = MAX_DEVIATIONS,
    ) -> "Design":
        """Build a design from the label and numeric feature statistics of a materialized ``df``.

        The label mean is smoothed with a pseudo-count of 0.5, so the link is defined for single-class or empty data.
        """
        finite_exprs = [
            f"if(abs(double({name})) < double('inf'), double({name}), NULL)"
            for name in map(quoted, numeric)
        ]
        n, mean, mean_weight, label_varies, *feature_stats = df.selectExpr(
            "count(*)",
            "coalesce((sum(_weight * _label) + 0.5) / (sum(_weight) + 1), 0.5D)",
            "coalesce(avg(_weight), 1D)",
            "min(_label) < max(_label)",
            *(
                f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
                for expr in finite_exprs
            ),
        ).first()
        terms = [
            Term(name, name, feature_mean, stddev, max_deviations)
            for name, (feature_mean, stddev, varies) in zip(numeric, feature_stats)
            if label_varies and varies and 0 < stddev < math.inf
        ]
        return cls(df, n, mean, mean_weight, bool(label_varies), terms)

    def with_categories(
        self, categorical: Sequence[str], shrinkage: float = 30.0, indicators: int = 0
    ) -> "Design":
        """Encode categorical features, so that many models of a binary label can be cross-validated on the same columns.

        Features with at most ``indicators`` levels are one-hot encoded. The others get a single target-encoded term,
        computed leave-one-out to avoid target leakage. That encoding decreases slightly as the row's own label
        increases, so its coefficient is constrained to be non-negative (``rising``). It is scaled so that a ridge
        penalty on this single coefficient equals the usual penalty on one coefficient per level.
        """
        if not (self.label_varies and categorical):
            return self
        df = self.rows
        terms = list(self.terms)
        nonnegative_indices = list(self.rising)
        level_exprs = {name: category_label(quoted(name)) for name in categorical}
        levels_df = df.select(
            "_label",
            "_weight",
            *(expr.alias(name) for name, expr in level_exprs.items()),
        )
        by_level = levels_df.unpivot(
            ["_label", "_weight"], None, "feature", "level"
        ).groupBy("feature", "level")
        agg_exprs = ("sum(_weight) AS weight", "sum(_weight * _label) AS total")
        level_stats_df = materialize_with_size_stats(
            by_level.agg(*map(F.expr, agg_exprs))
        )
        effect_norm = sqrt(
            F.sum(shrunk_effect(col("total"), col("weight"), self.mean, shrinkage) ** 2)
        )
        feature_stats = dict(
            level_stats_df.groupBy("feature")
            .agg(struct(count("*"), effect_norm))
            .collect()
        )
        leave_one_out_sums = F.expr("_tally.total - _weight * _label"), F.expr(
            "_tally.weight - _weight"
        )
        for name in categorical:
            n_levels, scale = feature_stats[name]
            if 1 < n_levels <= indicators:
                for (level,) in sorted(
                    level_stats_df.filter(col("feature") == name)
                    .select("level")
                    .collect()
                ):
                    terms.append(Term(name, f"_term_{len(terms)}", 0.0, 1.0, math.inf))
                    df = df.withColumn(terms[-1].column, level_exprs[name] == level)
            elif n_levels > 1 and scale:
                nonnegative_indices.append(len(terms))
                terms.append(Term(name, f"_term_{len(terms)}", 0.0, scale, math.inf))
                df = _join_level_value(
                    df, level_stats_df, name, struct("total", "weight"), "_tally"
                )
                df = df.withColumn(
                    terms[-1].column,
                    shrunk_effect(*leave_one_out_sums, self.mean, shrinkage),
                ).drop("_tally")
        return replace(self, rows=df, terms=terms, rising=nonnegative_indices)


def fit_linear_model(
    training: DataFrame,
    label: Column,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    family: str = "binomial",
    weight: Column | None = None,
    shrinkage: float = 30.0,
    max_deviations: float = MAX_DEVIATIONS,
    dense_levels: int = DENSE_LEVELS,
) -> LinearModel:
    """Fit a GLM on rows with a non-null ``label``, with one coefficient per numeric feature and per categorical level.

    ``shrinkage`` is the ridge penalty strength in zero-effect pseudo-observations, so it matters less on larger
    datasets. Numeric features are clipped to ``max_deviations`` standard deviations from their mean. With no rows, a
    single class or only constant features, the model predicts a constant.
    """
    if shrinkage <= 0:
        raise ValueError(
            "The shrinkage must be positive, or a category's effects would not be determined."
        )
    feature_cols = [*numeric, *categorical]
    labelled_df = training.select(
        label.cast("double").alias("_label"),
        (lit(1.0) if weight is None else weight.cast("double")).alias("_weight"),
        *map(quoted, feature_cols),
    ).filter("_label IS NOT NULL AND _weight > 0")
    design = Design.learn(
        materialize_with_size_stats(labelled_df), numeric, max_deviations
    )
    mean = design.mean
    initial_intercept = math.log(mean / (1 - mean if family == "binomial" else 1))
    if not design.label_varies:
        return LinearModel(family, feature_cols, initial_intercept)

    feature_by_alias = {f"category_{i}": name for i, name in enumerate(categorical)}
    encoded_df = design.rows.select(
        col("_label").alias("label"),
        col("_weight").alias("weight"),
        array(lit(1.0), *(term.standardised() for term in design.terms)).alias("x"),
        *(
            category_label(quoted(name)).alias(alias)
            for alias, name in feature_by_alias.items()
        ),
    )
    penalty = (
        shrinkage
        * design.mean_weight
        * {"binomial": mean * (1 - mean), "poisson": mean, "gamma": 1}[family]
    )
    initial_coefs = [initial_intercept, *[0.0] * len(design.terms)]
    coefs, levels_df = fit_effects(
        materialize_with_size_stats(encoded_df),
        list(feature_by_alias),
        family,
        penalty,
        initial_coefs,
        dense_levels,
    )
    intercept, *slopes = coefs.tolist()
    terms = [replace(term, weight=slope) for term, slope in zip(design.terms, slopes)]
    terms += [
        Term(name, f"_{alias}", 0.0, 1.0, math.inf, 1.0)
        for alias, name in feature_by_alias.items()
    ]
    if levels_df is not None:
        levels_df = levels_df.withColumn(
            "feature", constant(feature_by_alias, "map<string,string>")[col("feature")]
        )
    return LinearModel(family, feature_cols, intercept, terms, levels_df)
