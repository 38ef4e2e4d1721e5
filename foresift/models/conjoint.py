"""Conjoint analysis: part-worths, attribute importances and choice probabilities from a fitted choice model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, collect_list, expr, lit

from foresift.functions.numeric import sigmoid
from foresift.models.linear import LEVEL_SCHEMA, LinearModel
from foresift.operators.skew import with_group_aggregates
from foresift.sources.tables import create_local_dataframe
from foresift.sources.workspace import materialize_with_size_stats

# Bin width and clipping bound for log-odds histograms. Approximating each bin by its mean gives an error below 1e-4.
BIN_WIDTH, FARTHEST = 0.05, 40


def part_worths(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return ``share_of_offers``, ``part_worth`` and attribute ``importance`` per ``attribute`` and ``level``.

    A part-worth is the level's contribution to the log-odds of an average offer, holding other attributes fixed.
    Importance is the range of an attribute's part-worths divided by the sum of all attributes' ranges.
    """
    levels_df = (
        create_local_dataframe(spark, [], LEVEL_SCHEMA)
        if model.levels is None
        else model.levels
    )
    ranges_df = levels_df.groupBy("feature").agg(
        expr("max(effect) - min(effect) AS span")
    )
    # Safe to broadcast: there is one row per attribute.
    return levels_df.join(
        broadcast(with_group_aggregates(ranges_df, [], spans=F.sum("span"))), "feature"
    ).selectExpr(
        "feature AS attribute",
        "level",
        "share AS share_of_offers",
        "effect AS part_worth",
        "coalesce(try_divide(span, spans), 0D) AS importance",
    )


def with_choice_probability(
    part_worths_df: DataFrame, model: LinearModel, offers_df: DataFrame
) -> DataFrame:
    """Add each level's mean ``choice_probability``, computed as if every offer in ``offers_df`` had that level.

    To avoid a cross join of offers and levels, offers are aggregated into one log-odds histogram per attribute,
    excluding that attribute's effect.
    """
    attributes = [term for term in model.terms if term.is_category]
    if not attributes:
        return part_worths_df.withColumn("choice_probability", lit(None).cast("double"))
    scored_df = model.with_effects(offers_df).select(
        "*", model.predictor().alias("_predictor")
    )
    offsets_df = scored_df.select(
        *(
            (col("_predictor") - term.effect()).alias(term.feature)
            for term in attributes
        )
    )
    bin_index = expr(
        f"round(greatest(least(rest, {FARTHEST}), -{FARTHEST}) / {BIN_WIDTH})"
    )
    by_bin = offsets_df.unpivot([], None, "attribute", "rest").groupBy(
        "attribute", bin_index
    )
    by_attribute = by_bin.agg(
        expr("struct(count(*) AS n, avg(rest) AS rest) AS bin")
    ).groupBy("attribute")
    histograms_df = materialize_with_size_stats(
        by_attribute.agg(
            collect_list("bin").alias("bins"), F.sum("bin.n").alias("n_offers")
        )
    )
    expected_choices = aggregate(
        "bins", lit(0.0), lambda acc, x: acc + x.n * sigmoid(x.rest + col("part_worth"))
    )
    # Safe to broadcast: there is one histogram of bounded size per attribute.
    joined_df = part_worths_df.join(broadcast(histograms_df), "attribute", "left")
    return joined_df.select(
        *part_worths_df.columns,
        (expected_choices / col("n_offers")).alias("choice_probability"),
    )
