"""SentencePiece encoding via the shortest path through a transducer, and decoding via its inverse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    transform,
    unhex,
)

from cartlake.llm.batches import broadcast_model, map_slices
from cartlake.llm.piece_transducer import PieceTransducer
from cartlake.llm.vocabularies import PIECE_BPE, read_vocabulary


class PieceCodec:
    """Column functions that encode and decode text with a `.model` file, without a shuffle."""

    def __init__(self, model: str = PIECE_BPE):
        self._transducer = PieceTransducer(read_vocabulary(model))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text has no ids."""
        broadcast = broadcast_model(self._transducer)
        return map_slices(
            text, "array<int>", lambda texts: broadcast.value.encode(texts)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, returning null for a null array.

        The inverse transducer has a single state, so this is a table lookup inside the JVM.
        Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 sequences are replaced
        with U+FFFD.
        """
        lookup = split(
            lit(",".join(surface.hex() for surface in self._transducer.surfaces)), ","
        )
        hex_string = array_join(
            transform(ids, lambda token_id: get(lookup, token_id)), ""
        )
        text = make_valid_utf8(unhex(hex_string).cast("string"))
        adds_prefix = self._transducer.normaliser.adds_prefix
        return regexp_replace(text, r"\A ", "") if adds_prefix else text


def encode_documents(docs_df: DataFrame, model: str = PIECE_BPE) -> DataFrame:
    """Encode `text`, adding `ids`, `n_tokens` and a `round_trip` flag for lossless decoding.

    `round_trip` is false only where the model's normaliser changes the text, as it does with a
    literal "▁". Null text is treated as empty. All rows are preserved, including duplicates, and
    existing columns with these names are overwritten.
    """
    codec = PieceCodec(model)
    return docs_df.withColumn("ids", codec.encode("text")).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "round_trip": codec.decode("ids") == coalesce("text", lit("")),
        }
    )
