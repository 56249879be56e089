"""Batched token counting. Tasks return only the counts, and no shuffle is needed.

Texts are split at safe boundaries (single spaces between two visible characters), and the
segments are grouped into batches of similar byte size. A long text can span several batches,
while many short texts share one. Repeated continuation segments are encoded once per batch.

Long segments without spaces, such as Chinese text or tables, are split again where a letter or
digit is followed by a separator.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    split_into_chunks,
    limit_arrow_batch_size,
    offsets_and_bytes,
    to_python_strings,
    sanitize_text,
    strings_from_buffers,
)
from cartlake.llm.vocabularies import BYTE_BPE, read_vocabulary

# A tokenizer call uses a few hundred bytes of memory per byte of input.
TOKENIZER_BATCH_BYTES = 1 << 17
PART_OVERHEAD_BYTES = 24
LONG_PART_THRESHOLD = 1 << 14

SEPARATORS = "\n\r\t,;:，。、"
WORD_END = re.compile(rf"[^\W_](?=[{SEPARATORS}])")

# Sample text used to check that splitting does not change a tokenizer's counts.
PROBE_TEXT = "It's one of the 12 best in the U.S. (déjà vu), as it is . . . so 1 2 x"

# UTF-8 lead bytes of the two- and three-byte ranges that contain non-ASCII whitespace.
SPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3, 0xEF]}


class _Encoder:
    """Wraps a Hugging Face or SentencePiece tokenizer and detects which splits preserve counts."""

    def __init__(self, model_bytes: bytes, is_sentencepiece: bool):
        if is_sentencepiece:
            model = SentencePieceProcessor(model_proto=model_bytes)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            pieces = model.id_to_piece(list(range(len(model))))
            phrases = [
                piece.replace("▁", " ") for piece in pieces if "▁" in piece.strip("▁")
            ]
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = Tokenizer.from_buffer(model_bytes)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: model.encode_batch_fast(
                texts, add_special_tokens=False
            )
            phrases = [
                token.content for token in model.get_added_tokens_decoder().values()
            ]
        # SentencePiece prepends a space to every input, so strip it from continuation segments.
        self._drops_space = is_sentencepiece
        probes = [
            *(PROBE_TEXT.replace(" ", separator) for separator in SEPARATORS),
            *phrases,
        ]
        self._cuts_at_word_ends = not is_sentencepiece and all(
            self._length_in_chunks(probe, 0) == len(self._encode([probe])[0])
            for probe in probes
        )
        first, *rest = " ".join([PROBE_TEXT, *phrases, PROBE_TEXT]).split()
        continuations = [f" {word}" for word in rest]
        full_count, first_count = self.lengths(
            pa.array([first + "".join(continuations), first])
        )
        self.may_cut = (
            full_count
            == first_count + self.later_lengths(pa.array(continuations)).sum()
        )

    def _length_in_chunks(self, text: str, size: int = LONG_PART_THRESHOLD) -> int:
        return sum(
            len(self._encode([chunk])[0])
            for chunk in split_into_chunks(text, WORD_END, size)
        )

    def lengths(self, segments: pa.Array) -> np.ndarray:
        should_split = (
            pc.binary_length(segments).to_numpy() > LONG_PART_THRESHOLD
        ) & self._cuts_at_word_ends
        batches = slice_by_bytes(
            segments.filter(~should_split), TOKENIZER_BATCH_BYTES, PART_OVERHEAD_BYTES
        )
        encoded = (
            tokens
            for batch in batches
            for tokens in self._encode(to_python_strings(batch))
        )
        counts = np.empty(len(segments), np.int32)
        counts[~should_split] = np.fromiter(map(len, encoded), np.int32)
        counts[should_split] = [
            self._length_in_chunks(segment.as_py())
            for segment in segments.filter(should_split)
        ]
        return counts

    def later_lengths(self, segments: pa.Array) -> np.ndarray:
        """Return token counts for continuation segments, which start with a space."""
        return self.lengths(
            pc.utf8_slice_codeunits(segments, 1) if self._drops_space else segments
        )


def _find_safe_split_points(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the byte offsets in [`start`, `end`) of spaces between two visible characters."""
    spaces = np.flatnonzero(data[start:end] == ord(" ")) + start
    before = data.take(spaces - 1, mode="clip")
    after = data.take(spaces + 1, mode="clip")
    is_safe = (
        (np.minimum(before, after) > ord(" ")) & (before != 0x7F) & (after != 0x7F)
    )
    for width, lead_bytes in SPACE_LEAD_BYTES.items():
        is_safe &= ~np.isin(after, lead_bytes) & ~np.isin(
            data.take(spaces - width, mode="clip"), lead_bytes
        )
    return spaces[is_safe]


def _balanced_batches(
    data: np.ndarray, offsets: np.ndarray, batch_bytes: int, can_split: bool
) -> Iterator[np.ndarray]:
    """Yield the segment boundaries for each batch of roughly `batch_bytes` of text."""
    boundaries = offsets[:1]
    for start in range(offsets[0] + 1, offsets[-1] + 1, batch_bytes):
        end = min(start + batch_bytes, offsets[-1] + 1)
        is_boundary = np.zeros(end - start, bool)
        if can_split:
            is_boundary[_find_safe_split_points(data, start, end) - start] = True
        for positions, value in ((offsets - 1, False), (offsets, True)):
            is_boundary[positions[(positions >= start) & (positions < end)] - start] = (
                value
            )
        boundaries = np.concatenate(
            [boundaries[-1:], np.flatnonzero(is_boundary) + start]
        )
        if len(boundaries) > 1:
            yield boundaries


def _count_batch_tokens(
    encoder: _Encoder, texts: pa.Array, batch_bytes: int
) -> pa.Array:
    offsets, data = offsets_and_bytes(texts)
    totals = np.zeros(len(texts), np.int64)
    for boundaries in _balanced_batches(data, offsets, batch_bytes, encoder.may_cut):
        segments = strings_from_buffers(boundaries, data)
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        is_first = boundaries[:-1] == offsets[text_indices]
        continuations = segments.filter(~is_first).dictionary_encode()
        continuation_counts = encoder.later_lengths(continuations.dictionary)[
            continuations.indices.to_numpy()
        ]
        np.add.at(
            totals, text_indices[is_first], encoder.lengths(segments.filter(is_first))
        )
        np.add.at(totals, text_indices[~is_first], continuation_counts.astype(np.int64))
    return pa.array(totals)


def token_count(
    text: Column | str, tokenizer: str = BYTE_BPE, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the total number of tokens in each text, or 0 if it is null or empty.

    `tokenizer` is a Hugging Face `.json` file or a SentencePiece `.model` file. Special tokens are
    not added, and truncation and padding are disabled. Texts are not split if tokens can span
    spaces. For SentencePiece models, they are split only at spaces.
    """
    model_bytes = read_vocabulary(tokenizer)
    is_sentencepiece = str(tokenizer).endswith(".model")

    @arrow_udf("long")
    def token_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _Encoder(model_bytes, is_sentencepiece)
            yield _count_batch_tokens(encoder, texts, batch_bytes)

    limit_arrow_batch_size()
    return token_lengths(sanitize_text(text))


def count_tokens(
    docs: DataFrame, tokenizer: str = BYTE_BPE, limit: int = 512
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for `text`.

    Null text is treated as empty. All input rows are preserved, including duplicates. Existing
    columns with these names are overwritten.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer)}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
