"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the corpus folder holding any other input tables.
All stages but the last preserve their input columns. Every stage handles empty input, nulls in
any column, texts of any length, duplicate rows and extra columns with arbitrary names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aisleflow.llm import recipe
from aisleflow.llm.contamination import drop_contaminated
from aisleflow.llm.mixing import resample_corpus
from aisleflow.llm.pii import redact_pii
from aisleflow.llm.quality import drop_low_quality
from aisleflow.llm.simhash import drop_near_duplicates
from aisleflow.session import build_session
from aisleflow.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null or blank texts score the positive prior."""
    return drop_low_quality(docs, recipe.quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% word overlap with the benchmark. Keep null and blank texts."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text."""
    redacted_df = redact_pii(docs, recipe.pii_tagger(spark))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, numbering repeats in ``copy``.

    Null and blank texts contribute no tokens and are sampled at the average rate.
    """
    return resample_corpus(docs, recipe.fit_domain_mixture(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training corpus from ``sf_dir``, materializing each stage in the shared folder."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the training corpus")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
