"""Tests that the pipeline removes bad data injected into a corpus and keeps the rest."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from aisleflow.llm.pii_patterns import pattern_spans
from aisleflow.llm.recipe import TARGET_WEIGHTS, read_table
from aisleflow.sources.scratch import materialize
from tests.llm.corpora import (
    collect_sorted_by_id,
    apply_random_edits,
    generate_low_quality_text,
    table,
)

INJECTED_ID_OFFSET = 1_000_000


def test_each_stage_filters_or_redacts_its_injected_document(
    spark, corpus, corpus_rows
):
    high_quality_ids = {
        row.doc_id
        for row in read_table(spark, corpus, "labels").collect()
        if row.quality
    }
    words = " ".join(
        row["text"] for row in corpus_rows if row["doc_id"] in high_quality_ids
    ).split()
    clean_texts = [
        " ".join(word for word in words[start::20] if word.isalpha())
        for start in range(2)
    ]
    benchmark_text = max(
        (row.text for row in read_table(spark, corpus, "benchmark").collect()), key=len
    )
    # The email address is synthetic test data.
    texts = [
        clean_texts[0],
        generate_low_quality_text(0, 300),
        apply_random_edits(clean_texts[0], 0, 1),
        benchmark_text,
        f"{clean_texts[1]} jo@example.org",
    ]
    rows = [
        (INJECTED_ID_OFFSET + i, text, "en", "planted", len(text))
        for i, text in enumerate(texts)
    ]
    docs_df = read_table(spark, corpus, "documents")
    docs_df = docs_df.union(table(spark, docs_df.schema.toDDL(), rows))

    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        injected_rows = collect_sorted_by_id(
            docs_df.filter(col("source") == "planted"), "doc_id", "text", "n_chars"
        )
        retained_ids_by_stage.append(
            [doc_id - INJECTED_ID_OFFSET for doc_id, _, _ in injected_rows]
        )
    assert retained_ids_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    redacted_text = f"{clean_texts[1]} [EMAIL]"
    assert [row[1:] for row in injected_rows] == [
        (clean_texts[0], len(clean_texts[0])),
        (redacted_text, len(redacted_text)),
    ]


def test_final_corpus_is_redacted_and_matches_target_weights(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows) > 600
    assert not any(pattern_spans(row.text) for row in rows)
    total_tokens = sum(row.n_tokens for row in rows)
    token_shares = {
        domain: sum(row.n_tokens for row in rows if row.lang == domain) / total_tokens
        for domain in TARGET_WEIGHTS
    }
    assert token_shares == pytest.approx(TARGET_WEIGHTS, abs=0.04)
