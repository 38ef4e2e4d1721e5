"""Character-level features for short strings such as names, codes and formulas, where word tokens carry less signal."""

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.models.projection import latent_coordinates
from foresift.operators.text_features import character_tfidf
from foresift.sources.tables import read_table


@job
def char_ngram_tfidf(
    spark: SparkSession, data_dir: str, longest: int = 3, min_assets: int = 5
) -> DataFrame:
    """Compute character n-gram TF-IDF weights for asset names."""
    return character_tfidf(
        read_table(spark, data_dir, "ml_assets"),
        "asset_id",
        "asset_name",
        longest,
        min_assets,
    )


@job
def tfidf_svd_features(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Reduce the n-gram TF-IDF weights of asset names to dense feature columns using SVD."""
    named_assets = (
        read_table(spark, data_dir, "ml_assets")
        .dropna(subset=["asset_name"])
        .selectExpr("asset_id AS id")
    )
    weights = char_ngram_tfidf(spark, data_dir).selectExpr(
        "asset_id AS id", "ngram AS term", "weight"
    )
    return latent_coordinates(named_assets, weights, components).withColumnRenamed(
        "id", "asset_id"
    )
