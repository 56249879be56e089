"""Detect secrets in text using known patterns and sliding-window Shannon entropy.

The scan uses only built-in row-level expressions, so it needs no shuffle or Python UDF.
"""

import re
import string
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Iterable, Sequence
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.llm.batches import sanitize_text


class CharacterClass(NamedTuple):
    """A rule that flags runs of `alphabet` if any window reaches `min_entropy` bits/character."""

    kind: str
    alphabet: str
    min_entropy: float


# Patterns that are always reported, regardless of entropy or the allow-list.
SECRET_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
KNOWN_SECRET_PATTERNS = {
    "assign": SECRET_ASSIGNMENT_PREFIX + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARACTERS = 6

# Each threshold is about a third of a bit below the mean entropy of a random window.
ENTROPY_WINDOW_SIZE = 20
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass("entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.7),
)

# High-entropy false positives. A candidate is suppressed only if it consists entirely of these
# patterns and separators, so a harmless word in a path cannot hide an adjacent key.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}",  # integrity hashes
    r"(?i)(?>[a-z0-9]*?(?:example|placeholder|x{6}|abcdefghij|0123456789))[a-z0-9]*+",  # examples
    r"(?:(?:[A-Z]*+[a-z]{2,}+)++[A-Z]*+|[A-Z]++|[a-z])?+[0-9]*+",  # words and identifiers
)
PART_END = "(?:[+/_-]++|$)"

MASK = "[REDACTED]"

_SPAN_SCHEMA = "struct<start: int, rank: int, end: int, kind: string>"
_MATCH_SCHEMA = "struct<value: string, start: int, end: int>"
# Sum entropy in fixed point so that rounding error does not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it in nested lambdas."""
    return transform(array(value), body)[0]


def _long_array_literal(numbers: Iterable[int]) -> Column:
    """Build an array literal of longs with a single Spark call rather than one per element."""
    return expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima by stride doubling, as each append would copy the array."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), F.log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return _let(numbers, scan)


def _find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches, deriving offsets by summing match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            _prefix_scan(lengths, lambda left, right: left + right),
            lambda value, end: struct(value, end - length(value), end).cast(
                _MATCH_SCHEMA
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _as_spans(
    matches: Column, kind: str, rank: int, offset: Column | int = 0
) -> Column:
    def to_span(match: Column) -> Column:
        start = match["start"] + offset
        end = match["end"] + offset
        return struct(start, lit(rank), end, lit(kind)).cast(_SPAN_SCHEMA)

    return transform(matches, to_span)


def peak_entropy(
    run: Column, alphabet: str, window: int = ENTROPY_WINDOW_SIZE
) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of `alphabet`.

    A window's entropy is log2(window) - sum(count * log2(count)) / window. Each step updates only
    the counts of the incoming and outgoing characters and their two terms in the sum.
    Spark copies the counts at every step, so they are packed as bit fields into a few longs.
    """
    terms = [
        round(_FIXED_POINT_SCALE * count * log2(max(count, 1)))
        for count in range(window + 1)
    ]
    deltas = _long_array_literal(
        terms[count + 1] - terms[count] for count in range(window)
    )
    field_bits = window.bit_length()
    fields_per_word = 63 // field_bits
    word_indices = _long_array_literal(
        code // fields_per_word for code in range(len(alphabet))
    )
    increments = _long_array_literal(
        1 << code % fields_per_word * field_bits for code in range(len(alphabet))
    )
    initial_state = struct(
        _long_array_literal([0] * ceil(len(alphabet) / fields_per_word)).alias(
            "counts"
        ),
        lit(0).cast("long").alias("total"),
        lit(terms[window]).alias("least"),
    )

    def get_bit_field(character: Column) -> Column:
        """Return the index (`word`) and unit increment (`one`) of a character's packed count."""
        code = instr(lit(alphabet), character) - 1
        return struct(word_indices[code].alias("word"), increments[code].alias("one"))

    def get_count(counts: Column, field: Column) -> Column:
        return call_function("div", counts[field["word"]], field["one"]) % (
            1 << field_bits
        )

    def get_increment(field: Column, word_index: Column) -> Column:
        return when(field["word"] == word_index, field["one"]).otherwise(0)

    def find_min_total(fields: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = fields[i]
            outgoing = get(fields, i - window)
            decrease = when(i < window, 0).otherwise(
                deltas[get_count(counts, outgoing) - 1]
            )
            change = when(incoming == outgoing, 0).otherwise(
                deltas[get_count(counts, incoming)] - decrease
            )
            total = state["total"] + change
            new_counts = transform(
                counts,
                lambda packed, j: packed
                - get_increment(outgoing, j)
                + get_increment(incoming, j),
            )
            new_min = least(state["least"], when(i >= window - 1, total))
            return struct(
                new_counts.alias("counts"), total.alias("total"), new_min.alias("least")
            )

        return aggregate(
            sequence(lit(0), size(fields) - 1), initial_state, slide_window
        )["least"]

    min_total = _let(transform(split(run, ""), get_bit_field), find_min_total)
    return log2(window) - min_total / (_FIXED_POINT_SCALE * window)


def _run_pattern(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{ENTROPY_WINDOW_SIZE},}}"


def _entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def find_high_entropy_runs(
        candidate: Column, rank: int, char_class: CharacterClass
    ) -> Column:
        runs = F.filter(
            _find_matches(candidate["value"], _run_pattern(char_class.alphabet)),
            lambda run: peak_entropy(run["value"], char_class.alphabet)
            >= char_class.min_entropy,
        )
        return _as_spans(runs, char_class.kind, rank, candidate["start"])

    def scan_candidate(candidate: Column) -> Column:
        ranked = enumerate(classes, len(KNOWN_SECRET_PATTERNS))
        return concat(
            *(
                find_high_entropy_runs(candidate, rank, char_class)
                for rank, char_class in ranked
            )
        )

    part_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
    allowed_pattern = f"^(?:(?:{part_pattern}){PART_END})++$"
    candidates = _find_matches(
        text, _run_pattern("".join(char_class.alphabet for char_class in classes))
    )
    filtered_candidates = F.filter(
        candidates, lambda match: ~match["value"].rlike(allowed_pattern)
    )
    return flatten(transform(filtered_candidates, scan_candidate))


def _known_pattern_spans(text: Column) -> Column:
    def has_min_value_length(match: Column) -> Column:
        value = regexp_replace(match["value"], f"^{SECRET_ASSIGNMENT_PREFIX}", "")
        return length(value) >= MIN_ASSIGNED_CHARACTERS

    matches = {
        kind: _find_matches(text, pattern)
        for kind, pattern in KNOWN_SECRET_PATTERNS.items()
    }
    matches["assign"] = F.filter(matches["assign"], has_min_value_length)
    return concat(
        *(_as_spans(matches[kind], kind, rank) for rank, kind in enumerate(matches))
    )


def secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets in the text as (`kind`, `start`, `end`); null or empty text has none.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds
    may overlap. They are sorted by start, then by order in `KNOWN_SECRET_PATTERNS` and `classes`.
    """

    def scan(sanitized_text: Column) -> Column:
        high_entropy_spans = _entropy_spans(sanitized_text, classes, allow_list)
        return sort_array(
            concat(_known_pattern_spans(sanitized_text), high_entropy_spans)
        )

    return transform(
        _let(sanitize_text(text), scan),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans in the text with a single mask."""

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(utf32, 4 * start + 1, 4 * (end - start))

        def get_preceding_text(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            return when(span["start"] >= start, slice_text(start, span["start"]))

        def decode_utf32(part: Column) -> Column:
            return decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")

        tail = slice_text(element_at(max_ends, -1), length(text))
        parts = concat(transform(spans, get_preceding_text), array(tail))
        return array_join(transform(parts, decode_utf32), MASK)

    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(
            _prefix_scan(spans["end"], greatest),
            lambda ends: build_masked_text(utf32, ends),
        ),
    )


def scan_secrets(
    docs_df: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add a `secrets` column with the spans that `secret_spans` finds in `text`.

    All rows are preserved, including duplicates. An existing `secrets` column is overwritten.
    """
    return docs_df.withColumn("secrets", secret_spans("text", allow_list=allow_list))


def redact_secrets(
    docs_df: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Mask every secret in `text`, preserving all rows. Null or secret-free text is unchanged."""

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitize_text("text"), spans)
        ).otherwise(col("text"))

    return docs_df.withColumn(
        "text", _let(secret_spans("text", allow_list=allow_list), redact)
    )
