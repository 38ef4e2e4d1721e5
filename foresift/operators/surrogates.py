"""Model-agnostic explanations of each row's score by local linear surrogates (LIME; Ribeiro, Singh and Guestrin, 2016).

The model is evaluated once, on a sample of points shared by all rows. Each row only weights those points by distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from foresift.functions import quoted
from foresift.functions.numeric import all_finite
from foresift.models.inference import Moments
from foresift.operators.batches import from_matrix, to_matrix, to_numbers
from foresift.operators.scoring import RowModel, score_rows
from foresift.operators.vectors import row_blocks

KERNEL_WIDTH = 0.75


def local_surrogates(
    df: DataFrame, model: RowModel, n_samples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return the rows with finite inputs, adding ``score``, the surrogate's ``local_score`` and ``<input>_weight``.

    Inputs are standardised, and ``n_samples`` points are drawn from a standard normal distribution in that space. Each
    weight is the surrogate's slope per standard deviation, or 0 for a constant input.
    """
    input_cols = list(model.inputs)
    valid_df = df.filter(all_finite(*map(quoted, input_cols)))
    moments = Moments.of(valid_df, input_cols)
    means = moments.means
    stds = np.sqrt(np.diag(moments.covariance))
    samples = np.random.default_rng(seed).normal(size=(n_samples, len(input_cols))) * (
        stds > 0
    )
    sample_table = pa.table(
        {
            "_probe": np.arange(n_samples),
            **dict(zip(input_cols, (means + samples * stds).T)),
        }
    )
    scored_table = (
        score_rows(df.sparkSession.createDataFrame(sample_table), model)
        .toArrow()
        .sort_by("_probe")
    )
    broadcast_samples = df.sparkSession.sparkContext.broadcast(
        (samples, to_numbers(scored_table["score"]))
    )

    @arrow_udf("array<double>")
    def fit_surrogates(values: pa.Array) -> pa.Array:
        (samples, scores), n_coefs = broadcast_samples.value, len(input_cols) + 1
        design = np.column_stack([np.ones(len(samples)), samples, scores])
        outer_products = (design[:, :-1, None] * design[:, None, :]).reshape(
            len(samples), -1
        )
        standardised = (to_matrix(values) - means) / np.where(stds > 0, stds, np.inf)
        centres, inverse_indices = np.unique(standardised, axis=0, return_inverse=True)
        coefs = []
        for block in row_blocks(len(centres), len(samples)):
            log_weights = (
                centres[block] @ samples.T - (samples**2).sum(axis=1) / 2
            ) / (KERNEL_WIDTH**2 * len(input_cols))
            weighted_sums = (
                np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
                @ outer_products
            ).reshape(-1, n_coefs, n_coefs + 1)
            coefs.append(
                (
                    np.linalg.pinv(weighted_sums[..., :-1], 1e-10, hermitian=True)
                    @ weighted_sums[..., -1:]
                )[..., 0]
            )
        coefs = np.concatenate(coefs)
        coefs[:, 0] += (coefs[:, 1:] * centres).sum(axis=1)
        return from_matrix((coefs * np.append(1, stds > 0))[inverse_indices])

    fitted_df = score_rows(valid_df, model).withColumn(
        "_fit", fit_surrogates(array(*map(quoted, input_cols)).cast("array<double>"))
    )
    output_cols = ["local_score", *(f"{name}_weight" for name in input_cols)]
    return fitted_df.withColumns(
        {name: col("_fit")[i] for i, name in enumerate(output_cols)}
    ).drop("_fit")
