"""Defaults for a corpus folder: input tables, model training data and target mixture weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from aisleflow.llm.mixing import Mixture, fit_mixture, train_domain_classifier
from aisleflow.llm.pii import PiiTagger, train_pii_tagger
from aisleflow.llm.pii_examples import generate_labelled_examples
from aisleflow.llm.quality import QualityModel, train_quality_model

DOMAIN_COLUMN = "lang"
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Return a predicate for the language model's 25% holdout split; false for null IDs."""
    return _in_fold(2, 4)


def is_quality_holdout() -> Column:
    """Return a predicate for the quality model's 20% holdout split; false for null IDs."""
    return _in_fold(0, 5)


def quality_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> QualityModel:
    """Train the quality classifier on ``documents`` using the folder's non-holdout labels."""
    labels = read_table(spark, folder, "labels")
    return train_quality_model(documents, labels.filter(~is_quality_holdout()))


def pii_tagger(spark: SparkSession) -> PiiTagger:
    """Train the PII tagger on the built-in synthetic examples."""
    return train_pii_tagger(generate_labelled_examples(spark))


def fit_domain_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates that match the target weights while preserving the total token count.

    The classifier is trained on rows with a domain label, then classifies every row by its text.
    """
    return fit_mixture(
        documents, train_domain_classifier(documents, DOMAIN_COLUMN), TARGET_WEIGHTS
    )
