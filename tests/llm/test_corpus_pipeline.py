from collections import Counter

import pytest

import corpus_pipeline
from cartlake.llm.secret_scan import MASK
from cartlake.llm.sentence_pieces import PieceCodec
from cartlake.session import create_local_dataframe
from cartlake.storage.scratch import materialize
from tests.llm.corpus import SAMPLE, prose, with_conflicting_columns
from tests.support import get_data_folder, values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def planted(spark):
    # The insult and the password are synthetic test data.
    texts = [
        prose(0, 3_000),
        prose(0, 3_000),
        f"{prose(0, 3_000)} again",
        "You stupid idiot, you worthless moron.",
        "Log in with password=hunter22 today.",
        None,
        "",
        *(prose(seed, 100) for seed in range(7, 40)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_local_dataframe(
        spark, [*rows, rows[10], (None, prose(99, 50), "en", "a", 1)], SCHEMA
    )
    return with_conflicting_columns(docs, "row", "score", "secrets", "copies", "ids")


def test_each_stage_transforms_previous_stage_output(spark, planted):
    outputs, docs = [], planted
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, get_data_folder(SAMPLE))))
    non_toxic, deduplicated, redacted, mixed, encoded = outputs
    assert all(output.dtypes == planted.dtypes for output in outputs[:-1])
    assert values(non_toxic, "doc_id") == values(
        planted.filter("NOT doc_id <=> 3"), "doc_id"
    )
    assert values(deduplicated, "doc_id") == [None, 0, 4, 5, *range(7, 40)]
    columns = ("doc_id", "text", "n_chars")
    before = set(values(deduplicated, *columns))
    after = set(values(redacted, *columns))
    assert len(before) == len(after) and after - before == {
        (4, f"Log in with {MASK} today.", 29)
    }
    copy_counts = Counter(values(mixed, *columns))
    assert copy_counts.keys() < after and 1 < max(copy_counts.values()) <= 3
    decoded = encoded.withColumn("text", PieceCodec().decode("ids"))
    assert values(decoded, "doc_id", "text") == values(
        mixed, "doc_id", "coalesce(text, '')"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
    }.items():
        create_local_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in encoded.columns and encoded.collect() == []
