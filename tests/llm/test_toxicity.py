"""All insults and threats in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import expr

from cartlake.llm.batches import CHUNK_CHARACTERS
from cartlake.llm.clause_grammar import ClauseMatcher
from cartlake.llm.queries import read_table, toxicity_scores
from cartlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cartlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SAMPLE,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, get_executed_plan, values

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("Take out the trash.", {"insult"}),
        ("You are such an IDIOT!", {"insult aimed"}),
        ("You’re not an idiot.", {"negated insult aimed"}),
        ("No, you idiot", {"insult aimed"}),
        ("It is not. You idiot", {"insult aimed"}),
        ("She called him a moron.", {"reported insult aimed"}),
        ('The sign read "stupid", you fool', {"reported insult", "insult aimed"}),
        ("I will kill you", {"threat aimed"}),
        ("You should be shot.", {"threat aimed"}),
        ("That will kill the process.", {"threat"}),
        ("I will never hurt you.", {"negated threat aimed"}),
        ("The note said I will kill you.", {"reported threat aimed"}),
        ("Frost can kill you.", set()),
        ('She wrote: "Go away. You are an idiot."', {"reported insult aimed"}),
        ("“Stop! But why?” You idiot", {"insult aimed"}),
        ("„Go. You idiot“ and «Go. You fool»", {"reported insult aimed"}),
        ('It is 5" wide you idiot, not 6" wide', {"insult aimed"}),
        ('"You idiot\nand so on"', {"insult aimed"}),
        ("_QUOTE you idiot _QUOTE", {"insult aimed"}),
        ("I said you are an idiot.", {"insult aimed"}),
        ("I was told you are an idiot.", {"reported insult aimed"}),
        ("He said hello, and you are an idiot.", {"insult aimed"}),
        ("He said, smiling, you are an idiot.", {"reported insult aimed"}),
        ("You are not only stupid but lazy.", {"insult aimed"}),
        ("That is not clever but stupid.", {"insult"}),
        ("No you idiot", {"insult aimed"}),
        ("I don't think you are stupid.", {"negated insult aimed"}),
        ("I will hunt you down and kill you.", {"threat aimed"}),
        ("I will never hunt you down and kill you.", set()),
        ("It will snow all night and frost can kill you.", set()),
        ("You should kill the process.", {"threat"}),
        ("You deserve to be tortured.", {"threat aimed"}),
    ],
)
def test_clause_matcher_detects_expected_patterns(text, patterns):
    assert ClauseMatcher(ToxicityModel().lexicon)(text)[1].keys() == patterns


def test_recognizes_quotation_across_chunk_boundary():
    text = f'{"a" * (CHUNK_CHARACTERS - 4)} "Go away. You idiot." You fool'
    matches = ClauseMatcher(ToxicityModel().lexicon)(text)[1]
    assert matches == {"reported insult aimed": 1.0, "insult aimed": 1.0}


def test_toxicity_score_depends_on_clause_context(spark):
    toxic = ["You are an idiot.", "I will kill you.", f"{prose(0, 200_000)}. You moron"]
    clean = [
        "You are not an idiot.",
        "He said you are an idiot.",
        "Take out the trash.",
    ]
    docs = make_documents(spark, [*toxic, *clean, *EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(
        docs.union(docs), "score", "patterns", "matched", "row"
    )
    scores = values(score_toxicity(docs), "doc_id", "score")
    assert all(
        0 < score < 1 and (score >= 0.5) == (doc_id < 3) for doc_id, score in scores
    )
    non_toxic_df = drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert values(non_toxic_df, "doc_id") == [
        doc_id for doc_id, _ in scores if doc_id >= 3
    ]


def test_fit_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["zorblat", "zorblax", "zorbluk", "quenk"]

    def make_toxic_text(seed: int) -> str:
        return " ".join(
            f"{prose(seed + i, 10)} {rng.choice(insults)}" for i in range(3)
        )

    near_duplicates = [
        f"you zorblat quenk of the harbour lighthouse {i}" for i in range(40)
    ]
    toxic = [*map(make_toxic_text, range(0, 120, 3)), *near_duplicates]
    clean = [f"{prose(seed, 30)} {'trash' * (seed % 3 == 0)}" for seed in range(300)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    labels = create_local_dataframe(
        spark, [*labels, *labels[:9], (None, 1), (100, None)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, [*toxic, *clean, None]), labels)
    unseen = [
        "a zorblim and a quenk",
        "I will kill you",
        "harbour lighthouse",
        "trash trash trash",
    ]
    assert values(drop_toxic(make_documents(spark, unseen), model), "doc_id") == [2, 3]


def test_fit_without_labels_returns_default_model(spark):
    empty_df = make_documents(spark, [])
    assert (
        fit_toxicity(empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(empty_df).collect() == []


def test_precision_and_recall_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    scores = toxicity_scores(spark, folder).filter("held_out")
    pairs = values(
        scores.join(read_table(spark, folder, "labels"), "doc_id"), "toxic", "predicted"
    )
    tp, fn, fp = (pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    folder = get_data_folder(SAMPLE)
    flipped_label = expr("if(crc32(cast(doc_id AS string)) % 5 = 0, 1 - toxic, toxic)")
    labels = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, folder, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = toxicity_scores(spark, str(tmp_path))
    assert values(scores) == values(toxicity_scores(spark, folder))
    plan = get_executed_plan(scores)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
