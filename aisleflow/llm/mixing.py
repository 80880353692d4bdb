"""Resample a corpus to target domain weights using soft domain membership.

A naive Bayes classifier trained on a labelled table gives each document a posterior over the
domains. A document sampled at ``rate`` contributes ``rate * tokens * posterior`` expected tokens to
each domain. The rates are fitted to the targets by non-negative least squares, using scaled
projected gradient steps (Bertsekas, 1982). Each step is one aggregation over a narrow table and
collects only a few totals per domain. All row-level work uses Spark built-in functions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode_outer,
    sequence,
    signum,
    split,
    when,
    xxhash64,
)

from aisleflow.llm.documents import (
    KEY_COLUMNS,
    join_by_document_key,
    count_rows_by_class,
    build_key_columns,
    uniform,
)
from aisleflow.sources.scratch import materialize

NUM_BUCKETS = 1 << 16
MAX_DOMAINS = 32
SMOOTHING = 0.5
# Naive Bayes assumes independent words, so it is overconfident on long texts. Scaling the mean log
# likelihood by at most this many words keeps the posteriors of mixed-domain texts soft.
EVIDENCE_WORDS = 4
TOLERANCE = 1e-4
# Convergence threshold for the squared projected gradient, relative to the loss.
STATIONARITY_TOLERANCE = 1e-6
MAX_STEPS = 1_000
INITIAL_DAMPING = 0.01
STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Log priors and per-domain log likelihoods for at most ``NUM_BUCKETS`` word hash buckets."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates by document key, with target and expected token counts per domain."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]


def _tokenize() -> Column:
    return F.filter(split("text", r"\s+"), lambda word: word != "")


def _hash_bucket(word_col: str) -> Column:
    return when(col(word_col).isNotNull(), pmod(xxhash64(word_col), lit(NUM_BUCKETS)))


def _alias_with_index(prefix: str, columns: Sequence[Column]) -> list[Column]:
    return [column.alias(f"{prefix}{index}") for index, column in enumerate(columns)]


def _indexed_columns(prefix: str, count: int) -> list[Column]:
    return [col(f"{prefix}{index}") for index in range(count)]


def train_domain_classifier(
    labelled: DataFrame, domain_col: str = "domain"
) -> DomainClassifier:
    """Train a naive Bayes classifier on all rows with a non-null ``text`` and domain."""
    training_rows = labelled.select(
        "text", col(domain_col).cast("string").alias("label")
    ).dropna()
    class_counts = count_rows_by_class(training_rows, MAX_DOMAINS)
    count_columns = _indexed_columns("uses", len(class_counts))
    domain_counts = [
        F.sum((col("label") == name).cast("int") * col("count"))
        for name in class_counts
    ]
    bucket_counts = materialize(
        training_rows.select("label", explode(_tokenize()).alias("word"))
        .groupBy("label", _hash_bucket("word").alias("bucket"))
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count"),
            *_alias_with_index("uses", [count + SMOOTHING for count in domain_counts]),
        )
    )
    totals = bucket_counts.agg(array(*map(F.sum, count_columns))).first()[0]
    log_likelihoods = [
        log(count / lit(total)) for count, total in zip(count_columns, totals)
    ]
    priors = tuple(
        math.log(size / sum(class_counts.values())) for size in class_counts.values()
    )
    return DomainClassifier(
        tuple(class_counts),
        priors,
        bucket_counts.select("bucket", *_alias_with_index("log", log_likelihoods)),
    )


def _compute_domain_memberships(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Compute token counts and a posterior ``share`` per domain for each document key.

    ``n_tokens`` is the token count per row; ``mass`` is the total over all rows with that key.
    """
    num_domains = len(classifier.domains)
    evidence_weight = least(F.count("known"), lit(EVIDENCE_WORDS))
    logits = [
        prior + coalesce(evidence_weight * avg(log_likelihood), lit(0.0))
        for prior, log_likelihood in zip(
            classifier.priors, _indexed_columns("log", num_domains)
        )
    ]
    row_count = count_if(coalesce("place", lit(0)) == 0)
    likelihoods = broadcast(classifier.likelihoods.withColumnRenamed("bucket", "known"))
    scored = (
        documents.select(*build_key_columns(), _tokenize().alias("words"))
        .select(*KEY_COLUMNS, posexplode_outer("words").alias("place", "word"))
        .join(likelihoods, _hash_bucket("word") == col("known"), "left")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("word").alias("mass"),
            row_count.alias("rows"),
            *_alias_with_index("logit", logits),
        )
    )
    max_logit = array_max(array(*_indexed_columns("logit", num_domains)))
    odds = [exp(logit - max_logit) for logit in _indexed_columns("logit", num_domains)]
    shares = [
        domain_odds / sum(_indexed_columns("odds", num_domains))
        for domain_odds in _indexed_columns("odds", num_domains)
    ]
    return scored.select("*", *_alias_with_index("odds", odds)).select(
        *KEY_COLUMNS,
        expr("mass div rows").alias("n_tokens"),
        "mass",
        *_alias_with_index("share", shares),
    )


def _projected_gradient_step(scaled_residuals: np.ndarray) -> Column:
    """Return the rate after one gradient step, clipped to be non-negative."""
    gradient_terms = [
        share * residual
        for share, residual in zip(
            _indexed_columns("share", len(scaled_residuals)), scaled_residuals.tolist()
        )
    ]
    return greatest(col("rate") - sum(gradient_terms), lit(0.0))


def _compute_solver_stats(
    state: DataFrame, num_domains: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the squared gradient norm, tokens per domain, and curvature over positive rates."""
    shares = _indexed_columns("share", num_domains)
    rate = col("rate")
    rows, columns = np.triu_indices(num_domains)
    products = [
        signum(rate) * shares[row] * shares[column]
        for row, column in zip(rows, columns)
    ]
    terms = [col("slope") ** 2, *[rate * share for share in shares], *products]
    sums = state.agg(*[F.sum(col("mass") * term) for term in terms]).first()
    sums = np.array([total or 0.0 for total in sums])
    curvature = np.zeros((num_domains, num_domains))
    curvature[rows, columns] = curvature[columns, rows] = sums[num_domains + 1 :]
    return sums[0], sums[1 : num_domains + 1], curvature


def _fit_rates(
    memberships: DataFrame,
    available_tokens: np.ndarray,
    target_tokens: np.ndarray,
    initial_rate: float,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Add the ``rate`` minimising squared residuals, each divided by its domain's available tokens.

    Plain gradient descent converges slowly when a target depends on a few short documents, so the
    residuals are preconditioned with the damped curvature. A step that does not reduce the loss is
    rejected and retried with more damping, which brings it closer to a plain gradient step. The fit
    stops when all residuals are within tolerance, or when the projected gradient is negligible
    relative to them, as it is at the optimum for infeasible targets.
    """
    available_tokens = np.maximum(available_tokens, 1.0)
    state = memberships.withColumns({"rate": lit(initial_rate), "slope": lit(0.0)})
    _, totals, curvature = _compute_solver_stats(state, len(target_tokens))
    damping = INITIAL_DAMPING
    for step in range(1, MAX_STEPS + 1):
        residuals = totals - target_tokens
        if (np.abs(residuals) <= tolerance * target_tokens.sum()).all():
            return state, totals
        scaled_residuals = np.linalg.solve(
            curvature + damping * np.diag(available_tokens), residuals
        )
        projected_gradient = col("rate") - _projected_gradient_step(
            residuals / available_tokens
        )
        trial_state = state.withColumns(
            {
                "rate": _projected_gradient_step(scaled_residuals),
                "slope": projected_gradient,
            }
        )
        gradient_sq_norm, new_totals, new_curvature = _compute_solver_stats(
            trial_state, len(target_tokens)
        )
        loss = (residuals**2 / available_tokens).sum()
        new_loss = ((new_totals - target_tokens) ** 2 / available_tokens).sum()
        if gradient_sq_norm <= STATIONARITY_TOLERANCE * loss:
            return state, totals
        if new_loss < loss:
            state = trial_state
            totals = new_totals
            curvature = new_curvature
        damping = max(damping / 4, tolerance**2) if new_loss < loss else damping * 8
        if step % STEPS_PER_TABLE == 0:
            state = materialize(state)
    raise RuntimeError(f"The rates did not converge in {MAX_STEPS} steps")


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates that allocate ``total_tokens`` across domains according to ``targets``.

    ``total_tokens`` defaults to the corpus token count. Tokens are whitespace-delimited words; null
    or blank text has none, and its posterior is the prior. Weights are relative, and a domain with
    no target gets weight zero. Targets for domains unknown to the classifier are ignored; if none
    remain, all rates are equal. Infeasible targets yield the closest feasible mixture, which is
    reported in ``expected``.
    """
    if any(weight < 0 for weight in targets.values()) or (total_tokens or 0) < 0:
        raise ValueError("Weights and token totals cannot be negative")
    domains = classifier.domains
    shares = _indexed_columns("share", len(domains))
    memberships = materialize(_compute_domain_memberships(documents, classifier))
    sums = memberships.agg(
        *[F.sum(col("mass") * share) for share in (1, *shares)]
    ).first()
    corpus_tokens, *available_tokens = [total or 0.0 for total in sums]
    token_budget = corpus_tokens if total_tokens is None else total_tokens
    weights = [targets.get(domain, 0.0) for domain in domains]
    weights = weights if any(weights) else available_tokens
    target_tokens = [token_budget * weight / (sum(weights) or 1) for weight in weights]

    uniform_rate = token_budget / corpus_tokens if corpus_tokens else 1.0
    fitted, expected_tokens = _fit_rates(
        memberships,
        np.array(available_tokens),
        np.array(target_tokens),
        uniform_rate,
        tolerance,
    )
    entries = [
        column
        for domain, share in zip(domains, shares)
        for column in (lit(domain), share)
    ]
    posteriors = create_map(*entries).cast("map<string, double>").alias("posteriors")
    rates = fitted.select(*KEY_COLUMNS, "n_tokens", posteriors, "rate")
    return Mixture(
        rates,
        dict(zip(domains, target_tokens)),
        dict(zip(domains, expected_tokens.tolist())),
    )


def with_rates(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` to the documents of a mixture.

    ``copies`` is the rate after unbiased stochastic rounding. The random value depends only on the
    seed and the document key, so task retries and duplicate rows get the same result.
    """
    copies = floor(col("rate") + uniform(*KEY_COLUMNS, lit(seed)))
    return join_by_document_key(documents, mixture.rates.withColumn("copies", copies))


def resample_corpus(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row of :func:`with_rates` ``copies`` times, numbering the repeats in ``copy``."""
    sampled = with_rates(documents, mixture, seed).filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))
