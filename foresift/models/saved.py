"""Load saved models by path, detecting the format automatically."""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from foresift.functions import quoted
from foresift.models.linear import LinearModel
from foresift.operators.scoring import PandasModel, RowModel
from foresift.sources.workspace import (
    is_write_complete,
    glob_paths,
    read_file,
    write_file,
)

# Spark ML's default output columns. It raises an error if they already exist in the input.
SPARK_OUTPUTS = ("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class SparkModel:
    """A fitted Spark ML model or pipeline. Spark ML validates the input schema, so ``inputs`` is left empty."""

    fitted: Transformer
    inputs: Sequence[str] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the probability of class 1 if available, else the prediction. Other columns are preserved."""
        input_df = df.withColumn(
            "_given", struct(*map(quoted, df.drop("score").columns))
        ).drop(*SPARK_OUTPUTS)
        try:
            scored_df = self.fitted.transform(input_df)
        except (AnalysisException, IllegalArgumentException) as exc:
            raise ValueError(
                f"The table to score does not suit the model: {exc.getMessage()}"
            ) from exc
        score = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else col("prediction")
        )
        return scored_df.select("_given.*", score.alias("score"))


def save_python_model(spark: SparkSession, model: object, path: str) -> None:
    """Pickle a classifier for :func:`load_model`."""
    write_file(spark, path, cloudpickle.dumps(model))


def load_model(spark: SparkSession, path: str) -> RowModel:
    """Load the model at ``path``: a Spark ML directory, a ``LinearModel`` directory, or a pickled classifier.

    A pickled classifier must follow scikit-learn conventions: ``feature_names_in_`` lists its features, and
    ``predict_proba`` accepts a pandas DataFrame. Unpickling can execute arbitrary code, so only load trusted files.
    """
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"There is no saved model at {path}.")
    if glob_paths(spark, f"{path}/metadata"):
        return SparkModel(DefaultParamsReader.loadParamsInstance(path, spark))
    if is_write_complete(spark, path):
        return LinearModel.load(spark, path)
    classifier = pickle.loads(read_file(spark, path))
    if not all(
        hasattr(classifier, name) for name in ("feature_names_in_", "predict_proba")
    ):
        raise ValueError(
            f"The object at {path} needs feature_names_in_ and predict_proba."
        )
    feature_cols = list(classifier.feature_names_in_)
    return PandasModel(
        feature_cols, lambda pdf: np.asarray(classifier.predict_proba(pdf))[:, -1]
    )
