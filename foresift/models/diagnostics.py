"""Diagnostics for linear and logistic regressions. Statistics are null when the regression is degenerate."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, exp, log

from foresift.functions.distributions import two_sided_normal_p
from foresift.functions.numeric import all_finite, finite_or_default
from foresift.models.inference import Moments, fit_logistic
from foresift.sources.tables import create_local_dataframe


def _breusch_pagan(
    df: DataFrame, moments: Moments, target: str, features: Sequence[str]
) -> float | None:
    fit = moments.regress(target, features)
    if fit is None or not features:
        return None
    residual = moments.combination([*features, target], [*-fit[0], 1.0])
    auxiliary_moments = Moments.of(
        df.withColumn("_square", residual * residual), [*features, "_square"]
    )
    if (
        auxiliary_moments.covariance[-1, -1]
        <= (1e-10 * auxiliary_moments.means[-1]) ** 2
    ):
        return None
    fit = auxiliary_moments.regress("_square", features)
    return fit and fit[1] / (1 - fit[1]) * (moments.n - len(features) - 1) / len(
        features
    )


def diagnose_linear_model(
    df: DataFrame,
    target: str,
    candidates: Sequence[str],
    min_fill_rate: Fraction = Fraction(3, 5),
) -> DataFrame:
    """Compute each feature's variance inflation factor ('vif') and the 'breusch_pagan' F statistic for ``target``.

    Candidates whose fraction of finite values is below ``min_fill_rate`` are dropped first, then incomplete rows.
    """
    n_rows, *finite_counts = df.agg(
        F.count("*"), *(F.count(finite_or_default(name)) for name in candidates)
    ).first()
    features = [
        name
        for name, count in zip(candidates, finite_counts)
        if count >= min_fill_rate * n_rows
    ]
    valid_df = df.filter(all_finite(*features, target))
    moments = Moments.of(valid_df, [*features, target])
    results = []
    for name in features:
        fit = moments.regress(name, [other for other in features if other != name])
        results.append(("vif", name, fit and 1 / (1 - fit[1]), moments.n))
    results.append(
        (
            "breusch_pagan",
            target,
            _breusch_pagan(valid_df, moments, target, features),
            moments.n,
        )
    )
    return create_local_dataframe(
        df.sparkSession,
        results,
        "test_name string, variable string, statistic double, n long",
    )


def linearity_of_log_odds(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Run the Box-Tidwell test on rows with positive features. A significant ``x * ln(x)`` term means nonlinearity."""
    valid_df = df.filter(
        col(label).isin(0, 1)
        & all_finite(*features)
        & (array_min(array(*features)) > 0)
    )
    log_interactions = {f"_{name}_bend": col(name) * log(name) for name in features}
    fit = fit_logistic(
        valid_df.withColumns(log_interactions), label, [*features, *log_interactions]
    )
    if fit is None:
        n = valid_df.count()
        results = [(name, n, None, None, None, None) for name in features]
    else:
        estimates = zip(
            features,
            fit.parameters[-len(features) :].tolist(),
            fit.standard_errors()[-len(features) :].tolist(),
        )
        results = [
            (name, fit.moments.n, coef, se, coef / se, two_sided_normal_p(coef / se))
            for name, coef, se in estimates
        ]
    schema = "variable string, n long, coefficient double, std_error double, z double, p_value double"
    return create_local_dataframe(df.sparkSession, results, schema)


def compute_influence(
    df: DataFrame, keep_cols: Sequence[str], label: str, features: Sequence[str]
) -> DataFrame:
    """Compute each complete row's ``fitted`` probability, ``leverage`` and Cook's distance.

    Rows with a Cook's distance above 4 / n are flagged as ``influential``.
    """
    valid_df = df.filter(col(label).isin(0, 1) & all_finite(*features))
    fit = fit_logistic(valid_df, label, features)
    if fit is None:
        null_exprs = (
            f"double(NULL) AS {name}" for name in ("fitted", "leverage", "cooks_d")
        )
        return valid_df.selectExpr(
            *keep_cols, *null_exprs, "boolean(NULL) AS influential"
        )
    # The squared Pearson residual equals the odds against the observed outcome.
    residual_sq = exp(fit.log_odds() * (1 - 2 * col(label)))
    scored_df = valid_df.select(
        *keep_cols,
        fit.probability().alias("fitted"),
        fit.leverage().alias("leverage"),
        residual_sq.alias("surprise"),
    )
    return scored_df.selectExpr(
        "* EXCEPT (surprise)",
        f"try_divide(surprise * leverage, {len(features) + 1} * pow(1 - leverage, 2)) AS cooks_d",
        f"cooks_d > 4 / {fit.moments.n} AS influential",
    )
