"""Random hyperparameter search for gradient-boosted trees, evaluated by cross-validated log loss on all rows."""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import (
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode
from pyspark.sql.types import NumericType

from foresift.functions import quoted
from foresift.functions.numeric import clip
from foresift.functions.text import MISSING_CATEGORY
from foresift.operators.sampling import with_stratified_fold
from foresift.sources.tables import require_columns, save_table, create_local_dataframe
from foresift.sources.workspace import materialize_with_size_stats

# Valid values for each hyperparameter: a range per numeric type, or a list of choices.
CONSTRAINTS = {
    "row_share": {"default": 1.0, "types": {"float": {"min": 0.05, "max": 1.0}}},
    "column_share": {"default": 1.0, "types": {"float": {"min": 0.05, "max": 1.0}}},
    "max_depth": {"default": 3, "types": {"int": {"min": 1, "max": 10}}},
    "n_trees": {"default": 20, "types": {"int": {"min": 1, "max": 5000}}},
    "learning_rate": {
        "default": 0.1,
        "types": {"float": {"min": 0.001, "max": 1.0}, "choice": {"values": ["auto"]}},
    },
}
CONSTRAINT_SCHEMA = "parameter string, type string, default string, min double, max double, allowed array<string>"
# Spark's trees do not support missing values, so impute a sentinel that a split can separate from all real values.
MISSING_SENTINEL = -1e300
# Target encoding smoothing, in pseudo-observations at the global label mean.
LEVEL_SHRINKAGE = 50
# Each tree takes several passes over the data, so scheduling overhead would dominate with small partitions.
ROWS_PER_TASK = 100_000


def build_constraint_table(
    spark: SparkSession, constraints: Mapping[str, Mapping] = CONSTRAINTS
) -> DataFrame:
    """Flatten nested constraints into one row per parameter and type."""
    rows = [
        (
            name,
            type_name,
            str(spec["default"]),
            limits.get("min"),
            limits.get("max"),
            limits.get("values"),
        )
        for name, spec in constraints.items()
        for type_name, limits in spec["types"].items()
    ]
    return create_local_dataframe(spark, rows, CONSTRAINT_SCHEMA)


def _is_allowed(name: str, value: object) -> bool:
    types = CONSTRAINTS.get(name, {}).get("types", {})
    ranges = [
        types[type_name]
        for type_name in {int: ("int", "float"), float: ("float",)}.get(type(value), ())
        if type_name in types
    ]
    return value in types.get("choice", {}).get("values", ()) or any(
        r["min"] <= value <= r["max"] for r in ranges
    )


def sample_trials(
    search_space: Mapping[str, Mapping | Sequence], n_trials: int, seed: int
) -> list[dict]:
    """Sample distinct parameter sets from a ``search_space`` of value lists and ``min``/``max`` ranges.

    Latin hypercube sampling covers each parameter's range evenly. A small space may yield fewer than ``n_trials`` sets.
    """
    rng, samples = np.random.default_rng(seed), {}
    for name, options in search_space.items():
        values = (
            [options["min"], options["max"]]
            if isinstance(options, Mapping)
            else list(options)
        )
        if not values or not all(_is_allowed(name, value) for value in values):
            raise ValueError(
                f"{name} cannot be {options}; its constraints are {CONSTRAINTS.get(name)}."
            )
        quantiles = (
            (rng.permutation(n_trials) + rng.random(n_trials)) / n_trials
        ).tolist()
        if not isinstance(options, Mapping):
            samples[name] = [values[int(q * len(values))] for q in quantiles]
        elif "int" in CONSTRAINTS[name]["types"]:
            samples[name] = [
                values[0] + int(q * (values[1] - values[0] + 1)) for q in quantiles
            ]
        else:
            samples[name] = [values[0] + q * (values[1] - values[0]) for q in quantiles]
    return [
        dict(zip(samples, combination))
        for combination in dict.fromkeys(zip(*samples.values()))
    ] or [{}]


def _build_classifier(params: Mapping, seed: int) -> GBTClassifier:
    params = {name: spec["default"] for name, spec in CONSTRAINTS.items()} | dict(
        params
    )
    return GBTClassifier(
        featuresCol="_features",
        labelCol="_label",
        maxIter=params["n_trees"],
        maxDepth=params["max_depth"],
        stepSize=(
            min(6 / params["n_trees"], 1)
            if params["learning_rate"] == "auto"
            else params["learning_rate"]
        ),
        subsamplingRate=params["row_share"],
        featureSubsetStrategy=str(float(params["column_share"])),
        seed=seed,
    )


@dataclass(frozen=True)
class TreeSearch:
    """A hyperparameter search for predicting the binary ``label`` from ``inputs``, with rows keyed by ``identity``.

    Each model is a Spark ``GBTClassifier`` fitted on its full training set. Up to ``parallel_fits`` train concurrently.
    """

    identity: Sequence[str]
    label: str
    inputs: Sequence[str]
    folds: int = 3
    parallel_fits: int = 10
    seed: int = 0

    def run(
        self,
        df: DataFrame,
        search_space: Mapping[str, Mapping | Sequence],
        n_trials: int,
        output_dir: str,
    ) -> DataFrame:
        """Return the out-of-fold ``probability`` per ``trial`` and labelled row, with ``cv_log_loss`` and ``is_best``.

        Writes the constraints, the ranked trials and the best model, refitted on all rows, to ``output_dir``.
        """
        spark = df.sparkSession
        param_sets = sample_trials(search_space, n_trials, self.seed)
        require_columns(df, [*self.identity, self.label, *self.inputs])
        save_table(build_constraint_table(spark), f"{output_dir}/constraints")
        label = col(quoted(self.label)).cast("double").alias("_label")
        labelled_df = df.select(
            *map(quoted, [*self.identity, *self.inputs]), label
        ).filter("_label IN (0, 1)")
        folds_df = materialize_with_size_stats(
            with_stratified_fold(
                labelled_df, self.identity, [], self.folds, 0.0, self.seed, "fold"
            )
        )

        predictions_df = reduce(
            DataFrame.union,
            (
                self._held_out(folds_df, fold + 1, param_sets)
                for fold in range(self.folds)
            ),
        )
        log_loss = F.expr(
            "avg(-ln(if(_label = 1, probability, 1 - probability))) AS cv_log_loss"
        )
        ranking = sorted(
            (loss, trial)
            for trial, loss in predictions_df.groupBy("trial").agg(log_loss).collect()
        )
        trial_rows = [
            (i + 1, trial, loss, json.dumps(param_sets[trial - 1]))
            for i, (loss, trial) in enumerate(ranking)
        ]
        trials_df = create_local_dataframe(
            spark,
            trial_rows,
            "loss_rank int, trial int, cv_log_loss double, settings string",
        )
        save_table(trials_df, f"{output_dir}/trials")
        if ranking:
            encoder, models = self._fit(folds_df, [param_sets[ranking[0][1] - 1]])
            PipelineModel([*encoder.stages, *models]).write().overwrite().save(
                f"{output_dir}/best_model"
            )

        param_exprs = (
            lit([params[name] for params in param_sets])[col("trial") - 1].alias(name)
            for name in search_space
        )
        # Safe to broadcast: there is only one row per trial.
        return predictions_df.join(broadcast(trials_df), "trial").select(
            "trial",
            *self.identity,
            "fold",
            *param_exprs,
            "probability",
            "cv_log_loss",
            F.expr("loss_rank = 1 AS is_best"),
        )

    def _held_out(
        self, df: DataFrame, fold: int, param_sets: Sequence[dict]
    ) -> DataFrame:
        """Score ``fold`` with each trial's model trained on the other folds, or predict 0.5 if those are empty."""
        train_df = df.filter(col("fold") != fold)
        validation_df = df.filter(col("fold") == fold)
        probabilities = [lit(0.5)] * len(param_sets)
        if not (train_df.isEmpty() or validation_df.isEmpty()):
            encoder, models = self._fit(train_df, param_sets)
            validation_df = encoder.transform(validation_df)
            for i, model in enumerate(models):
                model.setProbabilityCol(f"_p{i}").setRawPredictionCol(
                    ""
                ).setPredictionCol("")
                validation_df = model.transform(validation_df)
                probabilities[i] = clip(vector_to_array(f"_p{i}")[1], 1e-12, 1 - 1e-12)
        exploded = posexplode(array(*probabilities)).alias("trial", "probability")
        predictions_df = validation_df.select(
            *self.identity, "fold", "_label", exploded
        ).withColumn("trial", col("trial") + 1)
        return materialize_with_size_stats(predictions_df)

    def _fit(
        self, df: DataFrame, param_sets: Sequence[dict]
    ) -> tuple[PipelineModel, list[GBTClassificationModel]]:
        encoder = self._encoder(df).fit(df)
        encoded_df = (
            encoder.transform(df)
            .select("_features", "_label")
            .coalesce(df.count() // ROWS_PER_TASK + 1)
        )
        try:
            encoded_df.persist()
            with ThreadPoolExecutor(self.parallel_fits) as pool:
                return encoder, list(
                    pool.map(
                        lambda params: _build_classifier(params, self.seed).fit(
                            encoded_df
                        ),
                        param_sets,
                    )
                )
        finally:
            encoded_df.unpersist()

    def _encoder(self, df: DataFrame) -> Pipeline:
        """Build a pipeline that target-encodes categorical features and assembles all inputs into ``_features``."""
        numeric = [
            name
            for name in self.inputs
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        categorical = [name for name in self.inputs if name not in numeric]
        stages, feature_exprs = [], [f"double({quoted(name)})" for name in numeric]
        if categorical:
            level_cols, index_cols, encoded_cols = (
                [f"_{prefix}{i}" for i in range(len(categorical))]
                for prefix in ("level", "code", "mean")
            )
            level_exprs = (
                f"nvl(string({quoted(name)}), '{MISSING_CATEGORY}') AS {alias}"
                for name, alias in zip(categorical, level_cols)
            )
            stages += [
                SQLTransformer(
                    statement=f"SELECT *, {', '.join(level_exprs)} FROM __THIS__"
                ),
                StringIndexer(
                    inputCols=level_cols, outputCols=index_cols, handleInvalid="keep"
                ),
                TargetEncoder(
                    inputCols=index_cols,
                    outputCols=encoded_cols,
                    labelCol="_label",
                    handleInvalid="keep",
                    smoothing=LEVEL_SHRINKAGE,
                ),
            ]
            feature_exprs += encoded_cols
        input_cols = [f"_input{i}" for i in range(len(feature_exprs))]
        imputed_exprs = (
            f"IF(abs({expr}) < double('inf'), {expr}, {MISSING_SENTINEL}) AS {alias}"
            for expr, alias in zip(feature_exprs, input_cols)
        )
        stages += [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"
            ),
            VectorAssembler(inputCols=input_cols, outputCol="_features"),
        ]
        return Pipeline(stages=stages)
