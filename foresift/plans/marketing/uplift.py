"""Uplift modeling for an offer campaign: incremental response, targeting profit and debiased treatment effects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
)
from pyspark.sql.types import NumericType

from foresift.catalog import job
from foresift.functions.numeric import (
    finite_or_default,
    flag,
    null_to_zero,
    sigmoid,
    weighted_mean,
)
from foresift.models.conjoint import part_worths
from foresift.models.inference import fit_logistic
from foresift.models.linear import MAX_DEVIATIONS, fit_linear_model
from foresift.operators.ordered import distribution_bin, running_totals
from foresift.operators.reshape import melt
from foresift.operators.skew import salted_join, with_group_aggregates
from foresift.sources.tables import read_table
from foresift.sources.workspace import materialize

TREATMENT_COLUMN = "treatment_ind"
SCORING_FROM = date(2023, 1, 1)
NUMERIC_FEATURES = (
    "sum_insured",
    "engine_capacity",
    "current_premium",
    "no_claim_bonus",
    "customer_tenure",
)
CATEGORICAL_FEATURES = ("vehicle_make", "gender", "distribution_channel")
CELL_KEYS = ["distribution_channel", "customer_tenure"]
# SQL predicate selecting the prospects that each targeting strategy contacts.
STRATEGIES = {
    "none": "false",
    "as_delivered": "treatment_ind = 1",
    "constant": "uplift > 0.1",
    "break_even": "uplift > round(offer_cost / offer_value, 9)",
}


def read_campaign(
    spark: SparkSession, data_dir: str, answered: bool = True
) -> DataFrame:
    """Read the policies in the offer campaign, by default only those with a known response."""
    prospects = read_table(spark, data_dir, "policies").filter(
        col(TREATMENT_COLUMN).isin(0, 1)
    )
    return (
        prospects.filter(col("binary_response").isin(0, 1)) if answered else prospects
    )


def with_interactions(
    df: DataFrame, features: Sequence[str], treatment_col: str = TREATMENT_COLUMN
) -> DataFrame:
    """Add a ``<feature>_trt`` interaction column per feature, so one model can learn a separate response per arm.

    Numeric features are multiplied by the 0/1 treatment indicator. Other features are null for control rows.
    """

    def build_interaction(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return finite_or_default(name) * col(treatment_col)
        return when(col(treatment_col) == 1, col(name))

    return df.withColumns({f"{name}_trt": build_interaction(name) for name in features})


def add_counterfactual_rows(
    df: DataFrame, treatment_col: str = TREATMENT_COLUMN
) -> DataFrame:
    """Return each row plus a copy with the treatment flipped and ``duplicated`` set to 1."""
    exploded = df.withColumn("duplicated", explode(lit([0, 1])))
    return exploded.withColumn(
        treatment_col, col(treatment_col).bitwiseXOR(col("duplicated"))
    )


@job
def uplift_scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the uplift scoring input: a treated and a control row per prospect, with interaction columns."""
    features = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    scoring_df = with_interactions(
        add_counterfactual_rows(read_campaign(spark, data_dir, answered=False)),
        features,
    )
    return scoring_df.select(
        "policy_id",
        TREATMENT_COLUMN,
        "duplicated",
        *(f"{name}_trt" for name in features),
    )


@job
def uplift_model(
    spark: SparkSession,
    data_dir: str,
    scoring_from: date = SCORING_FROM,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Train a response model on prospects before the scoring period, and predict uplift for those within it."""
    age_features = {
        "vehicle_age": year("effective_date") - col("model_year").cast("double"),
        "days_old": datediff("effective_date", "driver_dob"),
    }
    prospects = read_campaign(spark, data_dir, answered=False).withColumns(age_features)
    numeric_cols = [*NUMERIC_FEATURES, *age_features]
    in_scoring_period = col("effective_date") >= scoring_from

    def add_arm_features(df: DataFrame) -> DataFrame:
        ctl_cols = {
            f"{name}_ctl": when(col(TREATMENT_COLUMN) == 0, col(name))
            for name in CATEGORICAL_FEATURES
        }
        return with_interactions(
            df, [*numeric_cols, *CATEGORICAL_FEATURES]
        ).withColumns(ctl_cols)

    model = fit_linear_model(
        add_arm_features(prospects.filter(~in_scoring_period)),
        when(col("binary_response").isin(0, 1), col("binary_response")),
        [TREATMENT_COLUMN, *numeric_cols, *(f"{name}_trt" for name in numeric_cols)],
        [f"{name}_{arm}" for name in CATEGORICAL_FEATURES for arm in ("ctl", "trt")],
        max_deviations=max_deviations,
    )
    scored = prospects.filter(in_scoring_period).withColumn(
        "offered", col(TREATMENT_COLUMN)
    )
    for offer in (0, 1):
        scored = model.transform(
            add_arm_features(scored.withColumn(TREATMENT_COLUMN, lit(offer))),
            f"p{offer}",
        )
    return scored.selectExpr(
        "policy_id", f"offered AS {TREATMENT_COLUMN}", "p0", "p1", "p1 - p0 AS uplift"
    )


def compute_cell_uplifts(
    campaign: DataFrame, cell_keys: Sequence[str] = CELL_KEYS
) -> DataFrame:
    """Compute counts (``n0``, ``n1``), response rates (``p0``, ``p1``) and ``uplift`` for each cell with both arms."""
    is_treated = col(TREATMENT_COLUMN) == 1
    return (
        campaign.groupBy(*cell_keys)
        .agg(
            count_if(~is_treated).alias("n0"),
            count_if(is_treated).alias("n1"),
            avg(when(~is_treated, col("binary_response"))).alias("p0"),
            avg(when(is_treated, col("binary_response"))).alias("p1"),
        )
        .filter("n0 > 0 AND n1 > 0")
        .withColumn("uplift", expr("round(p1 - p0, 9)"))
    )


@job
def uplift_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treated and control prospects by uplift decile, with deciles computed within each arm."""
    arms = {"treated": {"n": "n1", "p": "p1"}, "control": {"n": "n0", "p": "p0"}}
    uplift_levels = (
        melt(
            compute_cell_uplifts(read_campaign(spark, data_dir)),
            ["uplift"],
            "arm",
            arms,
        )
        .groupBy("arm", "uplift")
        .agg(F.sum("n").alias("n"), weighted_mean("p", "n").alias("p"))
    )
    agg_exprs = []
    for arm in arms:
        arm_count = when(col("arm") == arm, col("n")).otherwise(0)
        agg_exprs += [
            F.sum(arm_count).alias(f"n_{arm}"),
            weighted_mean("p", arm_count).alias(f"pred_{arm}"),
            weighted_mean("uplift", arm_count).alias(f"uplift_{arm}"),
        ]
    ranked = running_totals(uplift_levels, ["arm"], ["uplift"], ["n"])
    deciles = ranked.groupBy(distribution_bin(10).alias("decile")).agg(*agg_exprs)
    return deciles.filter("n_treated > 0").withColumn(
        "prob_diff", expr("pred_treated - pred_control")
    )


@job
def campaign_policy_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit of four targeting strategies from each prospect's uplift, offer cost and offer value."""
    campaign = read_campaign(spark, data_dir)
    offers = campaign.filter("offer_value > 0 AND offer_cost IS NOT NULL")
    scored_offers = salted_join(
        offers, compute_cell_uplifts(campaign), CELL_KEYS, null_safe=True
    )

    def evaluate_strategy(strategy: str) -> Column:
        is_contacted = expr(STRATEGIES[strategy])
        cost = when(is_contacted, col("offer_cost")).otherwise(0)
        revenue = col("offer_value") * when(is_contacted, col("p1")).otherwise(
            col("p0")
        )
        return struct(
            lit(strategy).alias("strategy"),
            count_if(is_contacted).alias("n_contacted"),
            null_to_zero(F.sum(cost)).alias("cost"),
            null_to_zero(F.sum(revenue - cost)).alias("expected_profit"),
        )

    return scored_offers.agg(
        array(*map(evaluate_strategy, STRATEGIES)).alias("outcomes")
    ).select(inline("outcomes"))


def with_propensity_weights(campaign: DataFrame) -> DataFrame:
    """Add a stabilised inverse-propensity ``weight``, fitted on ``tenure`` and the ``dealer`` flag.

    The weights are null if the propensity model cannot be identified from these two covariates.
    """
    prospects = campaign.dropna(subset=["customer_tenure"]).withColumns(
        {
            "response": col("binary_response"),
            "tenure": col("customer_tenure"),
            "dealer": flag(col("distribution_channel") == "dealer"),
        }
    )
    weight = lit(None).cast("double")
    if propensity_model := fit_logistic(
        prospects, TREATMENT_COLUMN, ["tenure", "dealer"]
    ):
        p_treated = prospects.agg(avg(TREATMENT_COLUMN)).scalar()
        log_odds = propensity_model.log_odds()
        weight = when(
            col(TREATMENT_COLUMN) == 1, p_treated / sigmoid(log_odds)
        ).otherwise((1 - p_treated) / sigmoid(-log_odds))
    return prospects.withColumn("weight", weight)


@job
def propensity_weighted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and inverse-propensity-weighted means per arm, to estimate the effect of a non-randomised offer."""
    means = (
        mean
        for name in ("response", "tenure", "dealer")
        for mean in (
            avg(name).alias(f"{name}_raw"),
            weighted_mean(name, "weight").alias(f"{name}_weighted"),
        )
    )
    by_arm = with_propensity_weights(read_campaign(spark, data_dir)).groupBy(
        TREATMENT_COLUMN
    )
    return by_arm.agg(
        count("*").alias("n"), F.sum("weight").alias("weight_sum"), *means
    )


@job
def treatment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covariate balance as each segment's share of each arm before and after propensity weighting."""
    weighted = with_propensity_weights(read_campaign(spark, data_dir))
    segments = weighted.unpivot(
        [TREATMENT_COLUMN, "weight"], list(CATEGORICAL_FEATURES), "dimension", "segment"
    ).groupBy("dimension", "segment", TREATMENT_COLUMN)
    sizes = materialize(
        segments.agg(count("*").alias("n"), F.sum("weight").alias("weight"))
    )
    totals = with_group_aggregates(
        sizes,
        ["dimension", TREATMENT_COLUMN],
        arm_n=F.sum("n"),
        arm_weight=F.sum("weight"),
    )
    return totals.selectExpr(
        "dimension",
        "segment",
        TREATMENT_COLUMN,
        "n",
        "n / arm_n AS raw_share",
        "weight / arm_weight AS weighted_share",
    )


@job
def offer_part_worths(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("offer_value", "offer_cost", "distribution_channel"),
) -> DataFrame:
    """Run a conjoint analysis to estimate each attribute level's contribution to the log-odds of offer acceptance.

    The attributes are fitted jointly, and every level is listed, including null. An attribute's ``importance`` is the
    range of its part-worths divided by the sum of all attributes' ranges.
    """
    model = fit_linear_model(
        read_campaign(spark, data_dir).filter(col(TREATMENT_COLUMN) == 1),
        col("binary_response"),
        [],
        attributes,
    )
    return part_worths(spark, model)
