import random
from collections import Counter

import pytest

from cartlake.llm.quality_rules import MEASURES, apply_quality_rules, host_failure_rates
from cartlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "# "]
    random_texts = ["".join(rng.choices(fragments, k=size % 30)) for size in range(400)]
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    long_text = prose(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *["a"] * 12,
        *load_sample_texts(spark),
        boundary_text,
        long_text,
    ]
    quality_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, texts), "host", "n_words")
    )
    assert values(quality_df, "doc_id", *MEASURES, "base_failed") == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    host_stats = {f"good{i}": (100, 5 + i % 10) for i in range(60)}
    host_stats |= {"farm": (100, 85), "unlucky": (4, 3), None: (50, 49)}
    rows = [
        (doc_id, "too short" if doc_id < n_failures else prose(doc_id, 30), host)
        for host, (n_docs, n_failures) in host_stats.items()
        for doc_id in range(n_docs)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    quality_df = apply_quality_rules(docs)
    assert (
        values(quality_df.filter("NOT base_failed AND NOT kept"), "host")
        == ["farm"] * 15
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    rates = dict(quality_df.select("host", "host_failure_rate").distinct().collect())
    assert (
        rates[None] is None
        and 0.1 < rates["unlucky"] < 0.4
        and 0.7 < rates["farm"] < 0.85
    )


def test_fitted_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(1)
    rates = [rng.betavariate(2, 8) for _ in range(600)]
    rows = [
        (host, rng.random() < rates[host])
        for host in range(600)
        for _ in range(host % 40)
    ]
    smoothed_rates = host_failure_rates(
        create_local_dataframe(spark, rows, "host int, bad boolean"), {"bad": "bad"}
    )
    prior = smoothed_rates.first()
    assert prior.prior_rate == pytest.approx(0.2, abs=0.02)
    assert prior.prior_strength == pytest.approx(10, rel=0.25)


def test_only_host_in_corpus_is_not_rejected(spark):
    docs = make_documents(spark, ["short"] * 30 + [prose(0, 30)])
    assert values(apply_quality_rules(docs.union(docs)).filter("kept"), "doc_id") == [
        30,
        30,
    ]
    assert apply_quality_rules(docs.limit(0)).collect() == []
