import json
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.token_counts import (
    TOKENIZER_BATCH_BYTES,
    SEPARATORS,
    _Encoder,
    count_tokens,
    token_count,
)
from cartlake.llm.vocabularies import BYTE_BPE, PIECE_BPE, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

FRAGMENTS = [*"  \n\t\u00a0\u2003▁aéя7.", "  ", "'s", "The"]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<s>", "</s>"]


def count_tokens_with_library(tokenizer: str, texts: list[str | None]) -> list[int]:
    model_bytes, texts = read_vocabulary(tokenizer), [text or "" for text in texts]
    if tokenizer.endswith(".model"):
        return list(
            map(len, SentencePieceProcessor(model_proto=model_bytes).encode(texts))
        )
    model = Tokenizer.from_buffer(model_bytes)
    return [len(model.encode(text, add_special_tokens=False)) for text in texts]


def count_tokens_with_spark(
    spark, texts, tokenizer: str, batch_bytes: int
) -> list[int]:
    counts_df = make_documents(spark, texts).withColumn(
        "n", token_count("text", tokenizer, batch_bytes)
    )
    return [n for _, n in values(counts_df, "doc_id", "n")]


@pytest.mark.parametrize("tokenizer", [BYTE_BPE, "word_bpe_49k.json", PIECE_BPE])
@pytest.mark.parametrize("batch_bytes", [301, 1 << 20])
def test_chunking_and_batching_preserve_token_counts(spark, tokenizer, batch_bytes):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS + SPECIAL_TOKENS, k=size % 25))
        for size in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *load_sample_texts(spark)[:40],
        prose(1, 20_000),
        "x" * 5_000,
    ]
    assert count_tokens_with_spark(
        spark, texts, tokenizer, batch_bytes
    ) == count_tokens_with_library(tokenizer, texts)


@pytest.mark.parametrize("tokenizer", [BYTE_BPE, "word_bpe_49k.json", PIECE_BPE])
def test_counts_match_library_for_long_texts_without_spaces(spark, tokenizer):
    fragments = [*SEPARATORS, *"aéя7中.", "'s", "The", *SPECIAL_TOKENS]
    random_text = "".join(random.Random(2).choices(fragments, k=100_000))
    texts = [
        random_text,
        f"after a space {random_text}",
        "word\n" * 20_000,
        "今天天气很好。" * 9_000,
    ]
    assert count_tokens_with_spark(
        spark, texts, tokenizer, 1 << 20
    ) == count_tokens_with_library(tokenizer, texts)


def test_tokenizer_batch_size_is_bounded_for_texts_without_spaces(monkeypatch):
    encoder = _Encoder(read_vocabulary(BYTE_BPE), is_sentencepiece=False)
    batch_sizes = []

    def fake_char_encode(texts: list[str]) -> list[str]:
        batch_sizes.append(len("".join(texts).encode()))
        return texts

    monkeypatch.setattr(encoder, "_encode", fake_char_encode)
    texts = [
        "a\tb,12;" * 300_000,
        "今天天气很好。" * 90_000,
        *["今天天气很好。" * 100] * 4_000,
    ]
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, texts))
    assert max(batch_sizes) < 2 * TOKENIZER_BATCH_BYTES


def test_texts_are_not_chunked_when_tokens_can_span_spaces(spark, tmp_path):
    model = {"type": "WordLevel", "vocab": {"?": 0}, "unk_token": "?"}
    (tmp_path / "whole.json").write_text(json.dumps({"model": model}))
    assert count_tokens_with_spark(
        spark, ["a b c", "", "d e"], str(tmp_path / "whole.json"), 2
    ) == [1, 0, 1]
    assert count_tokens_with_spark(
        spark, ["a,b" * 20_000], str(tmp_path / "whole.json"), 1 << 20
    ) == [1]


def test_counts_and_over_limit_flag_for_edge_case_rows(spark):
    docs = make_documents(spark, [None, "", "é", "a" + " a" * 511, "a" + " a" * 512])
    counts_df = count_tokens(
        with_conflicting_columns(docs.union(docs), "n_tokens", "over_limit")
    )
    within_limit = [
        (0, 0, 0, False),
        (1, 0, 0, False),
        (2, 2, 1, False),
        (3, 1023, 512, False),
    ]
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(
        [*within_limit, (4, 1025, 513, True)] * 2
    )
    assert values(count_tokens(make_documents(spark, [None, ""])), "n_tokens") == [0, 0]
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_texts_are_encoded_once_and_not_shuffled(spark):
    plan = get_executed_plan(count_tokens(make_documents(spark, ["a"])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
