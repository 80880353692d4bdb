"""Report queries that run each corpus operator on a folder's full tables and omit the raw text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from aisleflow.llm import recipe
from aisleflow.llm.contamination import find_contamination
from aisleflow.llm.language import identify_language, train_language_model
from aisleflow.llm.licenses import scan_licenses
from aisleflow.llm.mixing import with_rates
from aisleflow.llm.neighbours import (
    build_index,
    quantize_embeddings,
    find_top_k_neighbours,
)
from aisleflow.llm.pii import PATTERN_KINDS, find_pii
from aisleflow.llm.quality import MIN_QUALITY_SCORE, score_quality
from aisleflow.llm.recipe import read_table
from aisleflow.llm.repeats import remove_repeats
from aisleflow.llm.simhash import group_near_duplicates

QUERY_STRIDE = 100


def _join_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates so domain token shares match the target weights."""
    documents = read_table(spark, folder, "documents")
    rates_df = with_rates(documents, recipe.fit_domain_mixture(documents))
    return rates_df.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_table(spark, folder, "documents")
    is_holdout = recipe.is_language_holdout()
    return identify_language(
        documents, train_language_model(documents.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's duplicate byte count and a SHA-256 digest of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set."""
    documents = read_table(spark, folder, "documents")
    return score_quality(
        documents, recipe.quality_model(spark, documents, folder)
    ).select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence mentions, detected licences and highest licence score."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        _join_distinct_values(col("mentions.label")).alias("base_labels"),
        _join_distinct_values(concat("mentions.label", "licenses.label")).alias(
            "labels"
        ),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans per document, plus per-kind counts and a digest of the regex matches."""
    pii_df = find_pii(read_table(spark, folder, "documents"), recipe.pii_tagger(spark))
    regex_spans = F.filter("pii_spans", lambda span: ~span["learned"])
    kinds = regex_spans["kind"]
    counts = [
        (size(kinds) - size(array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    return pii_df.select(
        "doc_id",
        *counts,
        sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    index = build_index(quantize_embeddings(read_table(spark, folder, "embeddings")))
    return find_top_k_neighbours(index, col("vec_id") % QUERY_STRIDE == 0)
