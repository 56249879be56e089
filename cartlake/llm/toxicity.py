"""Toxicity scoring by matching clauses against a weighted grammar.

The default model works for English without training. Fitting on labelled documents extends the
lexicon to other languages and communities, and calibrates the pattern weights to the labels.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode_outer,
    expr,
    least,
    lit,
    log1p,
    map_keys,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.llm.batches import map_texts
from cartlake.llm.clause_grammar import (
    INSULTS,
    PATTERN_WEIGHTS,
    ClauseMatcher,
    terms,
    tokenize_clauses,
)
from cartlake.storage.scratch import materialize, temporary_folder

# Cap on the evidence per pattern. Further matches do not affect the score.
MAX_EVIDENCE = 5.0

# A term is a lexicon candidate if its normalized lift, (rate - base_rate) / (1 - base_rate),
# reaches this threshold at the lower bound of its Wilson confidence interval.
MIN_LIFT = 0.4
CONFIDENCE_Z_SCORE = 2.0
# Each toxic document is attributed to its highest-confidence candidates. A term with few
# attributions merely co-occurs with toxic terms, like the other words on a toxic page with many
# near duplicates. Beyond the top two terms, identical attribution lists therefore count once.
BLAMES_PER_DOCUMENT, FULL_BLAMES = 5, 2
MIN_ATTRIBUTION_SHARE = 0.1

# Standard deviations of the Gaussian prior: wide for bias and overall scale, narrow for the rest.
WIDE_PRIOR, NARROW_PRIOR = 10.0, 1.0
NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: logit = bias + length_weight * ln(1 + tokens) + sum(weight * evidence)."""

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    weights: Mapping[str, float] = field(default_factory=PATTERN_WEIGHTS.copy)
    bias: float = -3.0
    length_weight: float = 0.0


def _match_patterns(lexicon: Mapping[str, float]) -> Column:
    return_type = "struct<n_tokens: long, evidence: map<string, double>>"
    return map_texts("text", return_type, ClauseMatcher(lexicon))


def _capped_evidence(matches: Column, pattern: str) -> Column:
    evidence = try_element_at(matches["evidence"], lit(pattern))
    return least(coalesce(evidence, lit(0.0)), lit(MAX_EVIDENCE))


def _words(text: str) -> set[str]:
    return set(filter(str.isalpha, set().union(*tokenize_clauses(text))))


def _distinct_terms(text: str) -> list[str]:
    return list(set().union(*map(terms, _words(text))))


def _attributed_terms(text: str, sureness: Mapping[str, float]) -> list[str]:
    """Return the highest-confidence candidate terms in a text, at most one per word."""

    def sort_key(term: str) -> tuple:
        return sureness[term], not term.endswith("*"), len(term), term

    matches_per_word = (sureness.keys() & terms(word) for word in _words(text))
    return heapq.nlargest(
        BLAMES_PER_DOCUMENT,
        {max(matches, key=sort_key) for matches in matches_per_word if matches},
        sort_key,
    )


def _count_attributions(
    examples: DataFrame, sureness: Mapping[str, float]
) -> dict[str, int]:
    top_terms = map_texts(
        "text", "array<string>", partial(_attributed_terms, sureness=sureness)
    )
    term_lists = (
        examples.filter("toxic")
        .select(top_terms.alias("terms"))
        .groupBy("terms")
        .count()
    )
    ranked = term_lists.select("count", posexplode_outer("terms").alias("rank", "term"))
    weight = when(col("rank") < FULL_BLAMES, col("count")).otherwise(1)
    return dict(ranked.groupBy("term").agg(F.sum(weight)).collect())


def _learn_lexicon(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the learned toxic terms plus the built-in insults not contradicted by the labels."""
    base_rate = examples.agg(expr("(count_if(toxic) + 1) / (count(1) + 2)")).first()[0]
    # With a plain explode, Spark would add a filter for empty arrays and evaluate the UDF twice.
    term = explode_outer(map_texts("text", "array<string>", _distinct_terms))
    term_counts = (
        examples.select("toxic", term.alias("term"))
        .dropna()
        .groupBy("term")
        .agg(count("*").alias("documents"), count_if("toxic").alias("toxic"))
    )
    n_docs = col("documents")
    n_toxic = col("toxic")
    z_squared = CONFIDENCE_Z_SCORE**2
    margin = sqrt(z_squared * (n_toxic * (n_docs - n_toxic) / n_docs + z_squared / 4))
    rates = {
        "strength": n_toxic / n_docs,
        "least": (n_toxic + z_squared / 2 - margin) / (n_docs + z_squared),
        "most": (n_toxic + z_squared / 2 + margin) / (n_docs + z_squared),
    }
    lifts = term_counts.withColumns(
        {name: (rate - base_rate) / (1 - base_rate) for name, rate in rates.items()}
    ).withColumn("refuted", col("term").isin(*INSULTS) & (col("most") < MIN_LIFT))
    significant = lifts.filter(col("refuted") | (col("least") >= MIN_LIFT))
    rows = (
        significant.orderBy(desc("refuted"), desc("least"), "term")
        .limit(max_terms)
        .collect()
    )
    attributions = _count_attributions(
        examples, {row.term: row.least for row in rows if not row.refuted}
    )
    learned_terms = {
        row.term: row.strength
        for row in rows
        if attributions.get(row.term, 0) > max(1, MIN_ATTRIBUTION_SHARE * row.toxic)
    }
    return (
        dict.fromkeys(INSULTS - {row.term for row in rows if row.refuted}, 1.0)
        | learned_terms
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_means: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Fit MAP coefficients under a Gaussian prior using Newton's method with line search."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = np.square((coefficients - prior_means) / prior_stds).sum() / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    estimate = prior_means
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ estimate))
        gradient = (
            features.T @ (probs - labels) + (estimate - prior_means) / prior_stds**2
        )
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            prior_stds**-2
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        estimate = min(
            (estimate - step / 4**exponent for exponent in range(6)), key=loss
        )
    return estimate


def _learn_weights(examples: DataFrame, lexicon: Mapping[str, float]) -> ToxicityModel:
    """Fit per-pattern offsets and a shared scale, which preserves the ranking of unseen patterns."""
    matches = examples.select("toxic", _match_patterns(lexicon).alias("matched"))
    table = matches.select(
        col("toxic").cast("double"),
        log1p("matched.n_tokens"),
        *(_capped_evidence(col("matched"), pattern) for pattern in PATTERN_WEIGHTS),
    ).toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    rows = rows[np.lexsort(rows.T)]
    labels = rows[:, 0]
    log_lengths = rows[:, 1]
    evidence = rows[:, 2:]
    base_weights = np.array(list(PATTERN_WEIGHTS.values()))
    features = np.column_stack(
        [np.ones(len(rows)), evidence @ base_weights, log_lengths, evidence]
    )
    prior_means = np.array([ToxicityModel.bias, 1.0, *np.zeros(1 + len(base_weights))])
    prior_stds = np.array([WIDE_PRIOR] * 2 + [NARROW_PRIOR] * (1 + len(base_weights)))
    coefficients = _fit_logistic(features, labels, prior_means, prior_stds)
    bias, scale, length_weight, *offsets = coefficients.tolist()
    weights = dict(
        zip(PATTERN_WEIGHTS, (scale * base_weights + offsets).tolist(), strict=True)
    )
    return ToxicityModel(lexicon, weights, bias, length_weight)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit the lexicon and weights to `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    Samples up to `max_examples` labelled documents by id hash and considers up to `max_terms`
    terms. Null ids and labels are ignored. Identical texts are deduplicated and treated as toxic
    if any copy is labelled toxic. Returns the default model if there are no labels.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(expr("bool_or(cast(toxic AS int) = 1) AS toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    unique_docs = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    unique_texts = unique_docs.groupBy("text").agg(bool_or("toxic").alias("toxic"))
    with temporary_folder(docs.sparkSession, "examples") as temp_dir:
        examples = materialize(unique_texts, temp_dir)
        return _learn_weights(examples, _learn_lexicon(examples, max_terms))


def _score(matches: Column, model: ToxicityModel) -> Column:
    logit = model.bias + model.length_weight * log1p(matches["n_tokens"])
    for pattern, weight in model.weights.items():
        logit += weight * _capped_evidence(matches, pattern)
    return 1 / (1 + exp(-logit))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the matched `patterns` for the full `text`.

    The score depends only on the text, and null text is treated as empty. All input rows are
    preserved, including duplicates. Existing columns with these names are overwritten.
    """
    matches = col("patterns")
    return docs.withColumn("patterns", _match_patterns(model.lexicon)).withColumns(
        {
            "score": _score(matches, model),
            "patterns": sort_array(map_keys(matches["evidence"])),
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    with_matches = docs.select(
        struct("*").alias("row"), _match_patterns(model.lexicon).alias("matched")
    )
    return with_matches.filter(_score(col("matched"), model) < threshold).select(
        "row.*"
    )
