"""Tests for the language and quality models' held-out accuracy and training data sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from aisleflow.llm import language, quality
from aisleflow.llm.arrays import softmax
from aisleflow.llm.documents import count_rows_by_class, collect_training_sample
from aisleflow.llm.queries import document_languages, document_quality
from aisleflow.llm.recipe import read_table
from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    generate_low_quality_text,
    make_text_df,
    generate_prose,
    table,
)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_prose(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "xx"), ("unlabelled", None)]
    return language.train_language_model(table(spark, "text string, lang string", rows))


def test_language_model_is_accurate_and_calibrated_on_held_out_data(
    spark, corpus, corpus_rows
):
    results = collect_sorted_by_id(
        document_languages(spark, corpus), "held_out", "lang_pred", "score"
    )
    held_out_results = [
        (prediction == row["lang"], score)
        for row, (held_out, prediction, score) in zip(corpus_rows, results)
        if held_out
    ]
    accuracy, confidence = np.mean(held_out_results, axis=0)
    assert (
        len(held_out_results) > 200
        and accuracy > 0.97
        and abs(confidence - accuracy) < 0.03
    )


def test_language_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    mostly_german = (
        f"{generate_prose(1, 2_000, 'en')} {generate_prose(2, 80_000, 'de')}"
    )
    texts = [generate_prose(99, 8, "fr").upper(), mostly_german, None, "", "12 ² _ !"]
    predictions = collect_sorted_by_id(
        language.identify_language(make_text_df(spark, texts), language_model),
        "lang_pred",
    )
    assert predictions == ["fr", "de", "und", "und", "und"]


def test_batch_predictions_match_individual_predictions(language_model):
    texts = [generate_prose(seed, seed % 4, "de") for seed in range(12)]
    assert language_model.predict(texts) == [
        language_model.predict([text])[0] for text in texts
    ]


def test_l1_penalty_zeroes_some_weights_of_seen_ngrams(language_model):
    seen_mask = language_model.idf < language_model.idf.max()
    assert 0 < (language_model.weights[:, seen_mask] == 0).mean() < 1


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = (softmax(logits).cumsum(1) < rng.random((5_000, 1))).sum(1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_quality_model_is_accurate_for_both_classes_on_held_out_data(spark, corpus):
    scored_df = document_quality(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1


def test_detects_low_quality_text_despite_invalid_labels(spark):
    texts = [
        (
            generate_low_quality_text(seed, 40)
            if seed % 4 == 0
            else generate_prose(seed, 40)
        )
        for seed in range(240)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(180)]
    labels += [(1, 1), (2, None), (None, 0), (3, 7), (10_000, 0)]
    docs = make_text_df(
        spark,
        [
            *texts,
            f"{generate_prose(0, 500)} {generate_low_quality_text(1, 60_000)}",
            None,
            " ",
        ],
    )
    model = quality.train_quality_model(
        docs, table(spark, "doc_id long, quality int", labels)
    )
    scored_df = quality.score_quality(docs, model)
    *scores, noisy_suffix_score, null_score, blank_score = collect_sorted_by_id(
        scored_df, "quality_score"
    )
    assert [score >= 0.3 for score in scores] == [seed % 4 > 0 for seed in range(240)]
    assert noisy_suffix_score < 0.3 and null_score == blank_score == pytest.approx(
        0.75, abs=0.01
    )


def test_models_without_training_data_return_defaults(spark):
    docs = make_text_df(spark, ["some text"]).withColumn(
        "lang", lit(None).cast("string")
    )
    predictions_df = language.identify_language(
        docs, language.train_language_model(docs)
    )
    model = quality.train_quality_model(
        docs, table(spark, "doc_id long, quality int", [])
    )
    scored_df = quality.score_quality(predictions_df, model)
    assert collect_sorted_by_id(
        scored_df, "lang_pred", "lang_score", "quality_score"
    ) == [("und", 0.0, 0.5)]


def test_samples_are_bounded_balanced_and_unaffected_by_duplicates(spark):
    rows = [(f"text {i:05}", "rare" if i < 40 else "usual") for i in range(4_000)]
    labelled_df = table(spark, "text string, label string", rows)
    sample = collect_training_sample(labelled_df, max_rows=500, max_bytes=300)
    assert len(sample) == 30
    assert (
        collect_training_sample(
            labelled_df.union(labelled_df).repartition(3), 30, 10**6
        )
        == sample
    )
    balanced_sample = collect_training_sample(
        labelled_df, 60, 10**6, count_rows_by_class(labelled_df, 2)
    )
    assert 20 <= balanced_sample["label"].to_pylist().count("rare") <= 40
    with pytest.raises(ValueError, match="more than 1 classes"):
        count_rows_by_class(labelled_df, 1)
