"""Tests that every document operator and pipeline stage handles edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from aisleflow.llm import recipe
from aisleflow.llm.contamination import find_contamination
from aisleflow.llm.language import identify_language, train_language_model
from aisleflow.llm.licenses import scan_licenses
from aisleflow.llm.mixing import with_rates
from aisleflow.llm.pii import find_pii
from aisleflow.llm.quality import score_quality
from aisleflow.llm.repeats import remove_repeats
from aisleflow.llm.simhash import group_near_duplicates
from corpus_pipeline import STAGES
from tests.llm.corpora import generate_prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use internally for temporary columns and lambda variables.
CONFLICTING_COLUMN_NAMES = """
    id version label count start windows anchor pieces words word place sites site matches own
    spans items root first rank draw mass share0 bucket known keyword value
""".split()
ROWS = [
    *[(1, generate_prose(1, 60), "en", "a", 1)] * 3,
    (1, generate_prose(2, 60, "de"), "de", "a", 2),
    (2, generate_prose(1, 60), "fr", None, None),
    (3, None, "en", "a", 0),
    (4, "", None, "a", 0),
    (5, " \n\0", "en", "a", 3),
    (6, generate_prose(3, 70_000), "en", "b", 9),
    (-7, "😀 ٣ " + "x" * 300_000, "", "", -1),
    (None, generate_prose(4, 60, "fr"), "fr", "b", 5),
    *[(None, None, None, None, None)] * 2,
]
OPERATORS = {
    "rate": lambda spark, df, corpus_dir: with_rates(df, recipe.fit_domain_mixture(df)),
    "n_hit": lambda spark, df, corpus_dir: find_contamination(
        df, recipe.read_table(spark, corpus_dir, "benchmark")
    ),
    "lang_pred": lambda spark, df, corpus_dir: identify_language(
        df, train_language_model(df)
    ),
    "removed_spans": lambda spark, df, corpus_dir: remove_repeats(df),
    "fingerprint": lambda spark, df, corpus_dir: group_near_duplicates(df),
    "quality_score": lambda spark, df, corpus_dir: score_quality(
        df, recipe.quality_model(spark, df, corpus_dir)
    ),
    "licenses": lambda spark, df, corpus_dir: scan_licenses(df),
    "pii_spans": lambda spark, df, corpus_dir: find_pii(df, recipe.pii_tagger(spark)),
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def documents(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "table")
    extra_columns = {
        name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
    }
    table(spark, DOCUMENTS_SCHEMA, request.param).withColumns(
        extra_columns
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_rows_by(rows, columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_populates_output_column_and_preserves_input(
    spark, corpus, documents, added
):
    rows = OPERATORS[added](
        spark, documents.withColumn(added, lit("stale")), corpus
    ).collect()
    assert count_rows_by(rows, documents.columns) == count_rows_by(
        documents.collect(), documents.columns
    )
    assert all(row[added] not in (None, "stale") for row in rows)
    distinct_results = {(row.doc_id, row.text, repr(row[added])) for row in rows}
    assert len(distinct_results) == len(count_rows_by(rows, ["doc_id", "text"]))


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_input_columns_and_emits_only_input_rows(
    spark, corpus, documents, name
):
    result_df = dict(STAGES)[name](spark, documents, corpus)
    column_limit = len(documents.columns) if name == STAGES[-1][0] else None
    assert result_df.dtypes[:column_limit] == documents.dtypes
    compare_columns = [column for column in documents.columns if column != "n_chars"]
    output_counts = count_rows_by(result_df.collect(), compare_columns)
    input_counts = count_rows_by(documents.collect(), compare_columns)
    assert output_counts.keys() <= input_counts.keys() and bool(output_counts) == bool(
        input_counts
    )
