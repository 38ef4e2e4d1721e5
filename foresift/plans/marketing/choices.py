"""Choice-based conjoint analysis: estimate part-worth utilities of product attributes from a choice survey."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foresift.catalog import job
from foresift.functions.text import normalize_text
from foresift.models.conjoint import part_worths, with_choice_probability
from foresift.models.linear import fit_linear_model
from foresift.operators.classification import holdout_report
from foresift.operators.sampling import in_sample
from foresift.sources.tables import log_report, read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize_with_size_stats

ATTRIBUTES = ("use_case", "form_factor", "gpu", "cores", "price", "brand", "case_color")


def prepare_answered_offers(
    survey: DataFrame, attributes: Sequence[str], holdout: float
) -> DataFrame:
    """Deduplicate answered offers, normalize attribute levels, and assign the ``held_out`` flag by respondent."""
    offers = (
        survey.filter("chosen IN (0, 1)")
        .select("offer_id", "respondent_id", "chosen", *attributes)
        .distinct()
    )
    levels = (
        normalize_text(col(name).cast("string")).alias(name) for name in attributes
    )
    return offers.select(
        "chosen", *levels, in_sample(["respondent_id"], holdout, 0).alias("held_out")
    )


@job
def choice_part_worths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attributes: Sequence[str] = ATTRIBUTES,
    holdout: float = 0.2,
) -> DataFrame:
    """Estimate the part-worth utility and choice probability of each attribute level from a choice survey.

    Attributes are fitted jointly, so a premium brand's effect is not confounded with its higher prices. The ``holdout``
    fraction of respondents is reserved for evaluation, and the model is saved along with the evaluation report.
    A level's ``choice_probability`` is the mean prediction with all answered offers set to that level.
    """
    folder = resolve_job_folder(spark, output_dir)
    offers = materialize_with_size_stats(
        prepare_answered_offers(
            read_table(spark, data_dir, "offer_choices"), attributes, holdout
        )
    )
    model = fit_linear_model(
        offers.filter("NOT held_out"), col("chosen"), [], attributes
    )
    model.save(spark, f"{folder}/choice_model")
    accuracy = holdout_report(
        model.transform(offers.filter("held_out")), "score", col("chosen")
    )
    log_report("Holdout accuracy", save_table(accuracy, f"{folder}/holdout_accuracy"))
    return save_table(
        with_choice_probability(part_worths(spark, model), model, offers),
        f"{folder}/part_worths",
    )
