"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is rendered as `<turn><role>user</role>text</turn>` followed by a newline. Roles and
texts are escaped by doubling backslashes and inserting one after the "<" of a delimiter or a
special token such as `<|endoftext|>`. This prevents text from injecting a turn and lets
`parse_turns` recover the original text.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.batches import sanitize_text
from cartlake.llm.token_counts import token_count
from cartlake.llm.vocabularies import BYTE_BPE
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

OPEN = "<turn><role>"
BODY = "</role>"
CLOSE = "</turn>\n"
TURN_PATTERN = re.compile(f"{OPEN}(.*?){BODY}(.*?){CLOSE}", re.DOTALL)
ESCAPE_PATTERN = r"\\|<(?=/?turn>|/?role>|\|)"
UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

# Long conversations are split into segments of this many turns, packed in separate tasks.
TURNS_PER_SEGMENT = 256
ROWS_PER_BATCH = 256

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
WINDOW_SCHEMA = f"""first_turn long, n_turns long, n_repeated long, n_tokens long, over_budget boolean,
    text string, loss_spans {SPANS_SCHEMA}, is_last boolean"""
DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""
DIGEST_OR_WINDOW_SCHEMA = f"""digest struct<{DIGEST_SCHEMA}>,
    window struct<first_turn long, n_repeated long, text string, loss_spans {SPANS_SCHEMA}>"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the history it may repeat as context."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384


def _escape(column: str) -> Column:
    return regexp_replace(sanitize_text(column), ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    return UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into an unescaped (role, text) pair for each turn."""
    return [
        (unescape(role), unescape(text)) for role, text in TURN_PATTERN.findall(window)
    ]


def _map_conversations(rows: DataFrame, func, fields_ddl: str) -> DataFrame:
    """Stream rows through `func`, which yields tuples of `conv_id` and the `fields_ddl` values."""
    key_type = rows.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {key_type}, {fields_ddl}")
    arrow_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch[offset : offset + ROWS_PER_BATCH].to_pylist()
        )
        for output_rows in batched(func(input_rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return rows.mapInArrow(process_batches, schema)


def _split_by_length(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Render turns and split them into single-segment and multi-segment conversations."""
    turns = conversations.select(
        struct("conv_id").alias("talk"), "turn", "role", "text"
    )
    long_conv_ids = materialize(
        turns.groupBy("talk").count().where(col("count") > TURNS_PER_SEGMENT)
    )
    rendered = concat(
        lit(OPEN), _escape("role"), lit(BODY), _escape("text"), lit(CLOSE)
    )
    columns = "talk.conv_id", "turn", "role", rendered.alias("rendered")
    return (
        skew_join(turns, long_conv_ids, "talk", "left_anti").select(*columns),
        skew_join(turns, long_conv_ids, "talk", "left_semi").select(*columns),
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add `position` and `total` without a window function over all of a conversation's turns."""
    block = struct("conv_id", floor(col("turn") / TURNS_PER_SEGMENT).alias("number"))
    turns = turns.withColumn("block", block)
    conv_window = Window.partitionBy("block.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("block.number"))
    )
    offsets = {
        "before": running_count - col("count"),
        "total": F.sum("count").over(conv_window),
    }
    blocks = turns.groupBy("block").count().withColumns(offsets)
    row_number = F.row_number().over(
        Window.partitionBy("block").orderBy("turn", "role", "rendered")
    )
    return turns.join(blocks, "block").withColumn(
        "position", col("before") + row_number - 1
    )


def _assign_segments(turns: DataFrame, history_turns: int) -> DataFrame:
    """Assign each numbered turn to its own segment and to later ones that may use it as context."""
    is_system = expr("position = 0 AND role <=> 'system'")
    history_end = when(~is_system, col("position") + history_turns)
    last_position = least(history_end, col("total") - 1)
    segments = sequence(
        floor(col("position") / TURNS_PER_SEGMENT),
        floor(last_position / TURNS_PER_SEGMENT),
    )
    is_last_segment = (col("stretch") + 1) * TURNS_PER_SEGMENT >= col("total")
    return turns.withColumn("stretch", explode(segments)).withColumn(
        "closes", is_last_segment
    )


def _build_segments(
    conversations: DataFrame, history_turns: int, tokenizer: str
) -> DataFrame:
    """Partition and sort turns by segment. Only long conversations are shuffled more than once."""
    short_df, long_df = _split_by_length(conversations)
    short_df = short_df.selectExpr(
        "*", "0L AS stretch", "true AS closes", "bigint(NULL) AS position"
    )
    turns = short_df.union(
        _assign_segments(_add_turn_positions(long_df), history_turns).select(
            short_df.columns
        )
    )
    token_counts_df = turns.withColumn("tokens", token_count("rendered", tokenizer))
    keys = ["conv_id", "stretch"]
    order_by = ["position", asc_nulls_last("turn"), "role", "rendered"]
    row_index = F.row_number().over(Window.partitionBy(keys).orderBy(order_by)) - 1
    sorted_df = (
        token_counts_df.repartition(*keys)
        .withColumn("place", row_index)
        .sortWithinPartitions(keys + order_by)
    )
    position = coalesce("position", "place").alias("position")
    return sorted_df.select(*keys, "closes", position, "role", "tokens", "rendered")


def _window_boundaries(
    token_counts: list[int], start: int, max_tokens: int, budget: WindowBudget
) -> Iterator[tuple[int, ...]]:
    """Yield the (history start, first new turn, exclusive stop) indices of each window."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        history_budget = min(budget.history_tokens, max_tokens - token_counts[start])
        earliest_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, hi=start
        )
        history_start = max(earliest_start, start - budget.history_turns)
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + max_tokens) - 1,
        )
        yield history_start, start, stop
        start = stop


def _build_window(
    context_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> tuple:
    offset = sum(len(turn["rendered"]) for turn in context_turns)
    loss_spans = []
    for turn in new_turns:
        start = offset + turn["rendered"].index(BODY) + len(BODY)
        offset = offset + len(turn["rendered"])
        if turn["role"] == "assistant":
            loss_spans.append((start, offset - len(CLOSE)))
    n_tokens = sum(turn["tokens"] for turn in context_turns + new_turns)
    text = "".join(turn["rendered"] for turn in context_turns + new_turns)
    first_turn = new_turns[0]["position"]
    return (
        first_turn,
        len(new_turns),
        len(context_turns),
        n_tokens,
        n_tokens > budget.tokens,
        text,
        loss_spans,
    )


def _pack_windows(budget: WindowBudget, rows: Iterable[dict]) -> Iterator[tuple]:
    segments = groupby(rows, itemgetter("conv_id", "stretch", "closes"))
    for (conv_id, segment, is_last_segment), group in segments:
        turns = list(group)
        system_turns = (
            [turns.pop(0)]
            if (turns[0]["position"], turns[0]["role"]) == (0, "system")
            else []
        )
        first_new = bisect_left(
            turns, segment * TURNS_PER_SEGMENT, key=itemgetter("position")
        )
        max_tokens = budget.tokens - sum(turn["tokens"] for turn in system_turns)
        boundaries = list(
            _window_boundaries(
                [turn["tokens"] for turn in turns], first_new, max_tokens, budget
            )
        )
        for history_start, start, stop in boundaries or [(0, 0, 0)]:
            context_turns = system_turns + turns[history_start:start]
            new_turns = turns[start:stop]
            if segment == start == 0:
                context_turns, new_turns = [], context_turns + new_turns
            yield conv_id, *_build_window(
                context_turns, new_turns, budget
            ), is_last_segment and stop == len(turns)


def format_conversations(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer: str = BYTE_BPE,
) -> DataFrame:
    """Convert rows of (`conv_id`, `turn`, `role`, `text`) into one row per training window.

    A window's `text` starts with `n_repeated` context turns: the conversation's leading system
    turn, if any, and as much history as the budget allows. These are followed by `n_turns` new
    turns, starting at position `first_turn`. `loss_spans` holds the code point ranges of the new
    assistant texts, so each is a training target exactly once. Turns are never split: one that
    does not fit gets a window flagged `over_budget`. `is_last` marks a conversation's final window.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
    `conv_id` form a single conversation. Other columns are ignored.
    """
    segments = _build_segments(conversations, budget.history_turns, tokenizer)
    return _map_conversations(segments, partial(_pack_windows, budget), WINDOW_SCHEMA)


def _digest_windows(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _is_complete_conversation(windows: list[dict]) -> bool:
    expected_starts = accumulate(
        (window["n_turns"] for window in windows[:-1]), initial=0
    )
    return windows[-1]["is_last"] and [
        window["first_turn"] for window in windows
    ] == list(expected_starts)


def _digest_complete_conversations(windows: Iterable[dict]) -> Iterator[tuple]:
    """Compute digests for complete, in-order conversations and pass all other windows through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        buffered_windows = list(islice(group, TURNS_PER_SEGMENT))
        if _is_complete_conversation(buffered_windows):
            yield conv_id, _digest_windows(buffered_windows), None
            buffered_windows = []
        yield from (
            (conv_id, None, window) for window in chain(buffered_windows, group)
        )


def _digest_remaining_conversations(rows: Iterable[dict]) -> Iterator[tuple]:
    for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
        if digest:
            yield from ((conv_id, *digest.values()) for _ in group)
        else:
            yield conv_id, *_digest_windows(row["window"] for row in group)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of formatted windows to detect lost, changed or duplicated turns and targets.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Windows may arrive in any order, but
    a conversation's windows skip the shuffle if they are already contiguous and sorted. Partial
    digests cannot be merged, so each remaining conversation is streamed through a single task in
    small batches.
    """
    projected_df = windows.select(
        "conv_id",
        "first_turn",
        "n_turns",
        "n_repeated",
        "text",
        "loss_spans",
        "is_last",
    )
    preaggregated_df = _map_conversations(
        projected_df, _digest_complete_conversations, DIGEST_OR_WINDOW_SCHEMA
    )
    sorted_df = preaggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_conversations(sorted_df, _digest_remaining_conversations, DIGEST_SCHEMA)
