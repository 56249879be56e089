import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cartlake.llm.piece_transducer import PieceTransducer
from cartlake.llm.sentence_pieces import PieceCodec, encode_documents
from cartlake.llm.vocabularies import PIECE_BPE, read_vocabulary
from cartlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

TEXTS = st.one_of(
    st.text(), st.text(" ▁\n\taeinrst.,'=-*0éß日ﬁＡ\u0301\u00a0😀", max_size=60)
)


def make_model_variant(model_type: str) -> bytes:
    """Serialize the original BPE model, or a unigram variant with random scores and NFKC rules."""
    model = ModelProto.FromString(read_vocabulary(PIECE_BPE))
    rng = random.Random(0)
    if model_type == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.uniform(2, 12)
        normalizer_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        charsmap = ModelProto.FromString(
            normalizer_proto
        ).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


def encode_text(transducer: PieceTransducer, text: str) -> list[int]:
    return transducer.encode(pa.array([text]))[0].as_py()


@pytest.fixture(scope="module")
def bpe():
    model_bytes = make_model_variant("bpe")
    return PieceTransducer(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def unigram():
    model_bytes = make_model_variant("unigram")
    return PieceTransducer(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_shortest_path_matches_bpe_encoding(bpe, text):
    transducer, reference = bpe
    assert encode_text(transducer, text) == reference.encode(text)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_shortest_path_is_an_optimal_unigram_encoding(unigram, text):
    """Permutations of the same pieces have equal scores, so check the order by decoding."""
    transducer, reference = unigram
    actual = encode_text(transducer, text)
    expected = reference.encode(text)
    assert sorted(actual) == sorted(expected) and reference.decode(
        actual
    ) == reference.decode(expected)


def test_rejects_model_without_byte_fallback():
    model = ModelProto.FromString(read_vocabulary(PIECE_BPE))
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceTransducer(model.SerializeToString())


def test_token_ids_match_sentencepiece_and_round_trip(spark, bpe):
    long_texts = [prose(2, 100_000), "ab" * 20_000, " " * 1_001]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *load_sample_texts(spark),
        *long_texts,
        "<s> <unk> <0x41>",
    ]
    encoded = encode_documents(
        with_conflicting_columns(make_documents(spark, texts), "ids", "round_trip")
    )
    expected = bpe[1].encode([text or "" for text in texts])
    assert values(encoded, "doc_id", "ids", "n_tokens", "round_trip") == [
        (doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected)
    ]


def test_flags_text_changed_by_normalization(spark):
    encoded = encode_documents(make_documents(spark, ["a▁b"]))
    assert values(encoded, "round_trip") == [False]
    assert get_executed_plan(encoded).count("ArrowEvalPython") == 1
    assert encode_documents(make_documents(spark, [])).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, bpe):
    hello_ids = bpe[1].encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [-5, None, 99_999, *hello_ids],
        [3 + 0xFF],
    ]
    ids_df = create_local_dataframe(
        spark, enumerate(id_lists), "id int, ids array<int>"
    )
    decoded = ids_df.select("id", PieceCodec().decode("ids").alias("text"))
    assert [text for _, text in values(decoded)] == [None, "", "hello", "hello", "�"]
