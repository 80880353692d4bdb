"""Tests that fitted sampling rates meet their targets or give the best non-negative fit."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from aisleflow.llm.mixing import (
    fit_mixture,
    resample_corpus,
    train_domain_classifier,
    with_rates,
)
from aisleflow.llm.queries import mixing_rates
from aisleflow.llm.recipe import TARGET_WEIGHTS
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_text_df,
    get_physical_plan,
    generate_prose,
    table,
)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [("law " * 6 + "code " * 4, "legal"), ("law " * 4 + "code " * 6, "software")]
    rows += [(None, "other"), ("law", None)]
    return train_domain_classifier(table(spark, "text string, domain string", rows))


@pytest.fixture(scope="module")
def blends(spark):
    return make_text_df(
        spark, ["law " * (i % 11) + "code " * (i % 7) for i in range(600)]
    )


def sum_tokens_by_domain(df, weight_expr="rate"):
    exploded_df = df.select(
        explode("posteriors"), "n_tokens", expr(weight_expr).alias("weight")
    )
    return dict(
        exploded_df.groupBy("key").agg(expr("sum(value * n_tokens * weight)")).collect()
    )


def test_mixing_rates_meet_targets_without_python_udfs(spark, corpus, corpus_rows):
    rates_df = mixing_rates(spark, corpus)
    assert "Python" not in get_physical_plan(
        rates_df
    ) and "Arrow" not in get_physical_plan(rates_df)
    total_tokens = sum(len(row["text"].split()) for row in corpus_rows)
    target_tokens = {
        domain: weight * total_tokens for domain, weight in TARGET_WEIGHTS.items()
    }
    assert sum_tokens_by_domain(rates_df) == pytest.approx(target_tokens, rel=1e-3)
    predictions = [
        max(probs, key=probs.get)
        for probs in collect_sorted_by_id(rates_df, "posteriors")
    ]
    assert (
        np.mean([pred == row["lang"] for pred, row in zip(predictions, corpus_rows)])
        > 0.95
    )


def test_mixed_domain_documents_meet_targets_with_some_zero_rates(blends, classifier):
    mixture = fit_mixture(
        blends, classifier, {"legal": 3, "software": 7, "unseen": 5}, 20_000
    )
    rates_df = with_rates(blends, mixture)
    assert mixture.wanted == pytest.approx({"legal": 6_000, "software": 14_000})
    assert sum_tokens_by_domain(rates_df) == pytest.approx(mixture.wanted, rel=1e-3)
    assert min(collect_sorted_by_id(rates_df, "rate")) == 0
    assert sum_tokens_by_domain(resample_corpus(blends, mixture), "1") == pytest.approx(
        mixture.wanted, rel=0.03
    )


def test_infeasible_targets_use_least_squares_solution(spark, classifier):
    docs_df = make_text_df(spark, ["law " * 10, "code " * 10])
    mixture = fit_mixture(docs_df, classifier, {"legal": 1})
    (probs, rate), (_, other_rate) = collect_sorted_by_id(
        with_rates(docs_df, mixture), "posteriors", "rate"
    )
    optimal_rate = 2 * probs["legal"] / (probs["legal"] ** 2 + probs["software"] ** 2)
    assert rate == pytest.approx(optimal_rate, rel=1e-3) and other_rate == 0
    assert mixture.expected["software"] > mixture.wanted["software"] == 0


def test_duplicate_rows_are_counted_and_texts_without_known_words_use_prior(
    spark, classifier
):
    rows = [(1, "law law")] * 3 + [
        (2, "code " * 6),
        (3, None),
        (4, " "),
        (5, generate_prose(0, 1)),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    rates_df = with_rates(docs_df, fit_mixture(docs_df, classifier, {"unseen": 1}))
    assert collect_sorted_by_id(rates_df, "n_tokens", "copies") == [
        (n_tokens, 1) for n_tokens in (2, 2, 2, 6, 0, 0, 1)
    ]
    assert (
        collect_sorted_by_id(rates_df, "posteriors")[-3:]
        == [{"legal": 0.5, "software": 0.5}] * 3
    )


def test_rejects_negative_weights(blends, classifier):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(blends, classifier, {"legal": -1})
