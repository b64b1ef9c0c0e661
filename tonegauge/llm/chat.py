"""Split conversations into training windows that fit a token budget.

Window boundaries are found from prefix sums of token counts and always fall between turns. Each
window repeats the system turn and some history as context. Its loss mask covers only assistant
text that appears in no earlier window, so each response is trained on exactly once.

Conversations are formatted in blocks of turns. Each block also includes the system turn and the
last turns of the previous block. Text is shuffled once, and the blocks of a conversation that is
too large for one task are distributed across tasks.
"""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegauge.llm.chat_template import parse_turns, render_turn, unescape
from tonegauge.llm.corpus import text_or_empty
from tonegauge.llm.vocabularies import Vocabulary
from tonegauge.operators.ordering import range_slices, with_running_aggregates
from tonegauge.operators.skew import HotKeys

BLOCK_TURNS = 256

WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_context int, n_new int, is_whole boolean, "
    "n_tokens bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint, max_window_tokens bigint"
)
_ROWS_PER_BATCH = 256
_PRE_TOKEN_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total tokens and on the turns and tokens of repeated history."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    budget: WindowBudget = WindowBudget(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    ``formatted`` holds ``n_context`` repeated turns followed by ``n_new`` new turns. ``first_turn``
    is the zero-based position of the first new turn in the conversation. ``loss_spans`` are the
    code point ranges of the new assistant texts, and ``n_tokens`` is the sum of the per-turn token
    counts. If ``is_whole`` is true, the conversation has no other window.

    Turns are never split: a turn that does not fit alongside the system turn gets a window that
    exceeds the budget. A null text or role is treated as empty. Turns are ordered by ``turn``
    (nulls last), then by role and text, and are not deduplicated. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if budget.history_turns >= block_turns:
        raise ValueError("a block must have more turns than the history")
    turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    hot_keys = HotKeys(turns, ["conv_id"])
    null_bigint = F.lit(None).cast("bigint")
    keyed = turns.where(~hot_keys.is_hot()).withColumns(
        {"place": null_bigint, "block": null_bigint}
    )
    if hot_keys.n_rows:
        keyed = keyed.unionByName(
            _assign_turn_blocks(turns.where(hot_keys.is_hot()), budget, block_turns)
        )
    ordered = keyed.repartition("conv_id", "block")
    ordered = ordered.sortWithinPartitions("conv_id", "block", "place", *_turn_order())
    return _map_rows(
        ordered,
        partial(_format_windows, vocabulary, budget, block_turns),
        WINDOW_SCHEMA,
    )


def compute_audit_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the formatted windows to audit a formatting run.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text under the loss mask. Windows that hold a whole conversation are hashed
    before the shuffle. Partial SHA-256 digests cannot be merged, so any other conversation is
    streamed through a single task in order, with only a few windows in memory at a time.
    """

    def digest_map_side(rows: Iterable[dict]) -> Iterator[dict]:
        return (_digest_conversation([row]) if row["is_whole"] else row for row in rows)

    def digest_reduce_side(rows: Iterable[dict]) -> Iterator[dict]:
        for (_, n_turns), group in groupby(rows, itemgetter("conv_id", "n_turns")):
            yield _digest_conversation(group) if n_turns is None else next(group)

    partly_digested = _map_rows(
        windows, digest_map_side, f"{WINDOW_SCHEMA}, {_DIGEST_FIELDS}"
    )
    ordered = partly_digested.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(ordered, digest_reduce_side, f"conv_id bigint, {_DIGEST_FIELDS}")


def compute_window_spans(
    token_counts: list[int], first_new: int, available_tokens: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield the turn indices (history start, first new turn, end) of each window.

    History is trimmed to fit the first new turn, which is included even if it exceeds
    ``available_tokens``.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        earliest = max(start - budget.history_turns, 0)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, earliest, start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _assign_turn_blocks(
    turns: DataFrame, budget: WindowBudget, block_turns: int
) -> DataFrame:
    """Add each turn's zero-based position (``place``) and emit a row per ``block`` that uses it."""
    numbered = with_running_aggregates(
        turns,
        by=["conv_id"],
        order=_turn_order(),
        slices=range_slices(
            turns, F.coalesce(F.col("turn").cast("double"), F.lit(math.inf))
        ),
        sums={"place": F.lit(1)},
        exclusive=True,
    )
    position = F.col("place")
    own_block = F.floor(position / block_turns)
    last_block = F.floor((F.col("place_total") - 1) / block_turns)
    is_system = (position == 0) & (F.col("role") == "system")
    last_history_block = F.least(
        last_block, F.floor((position + budget.history_turns) / block_turns)
    )
    blocks = F.sequence(
        own_block, F.when(is_system, last_block).otherwise(last_history_block)
    )
    return numbered.withColumn("block", F.explode(blocks)).drop("place_total")


def _iter_blocks(
    rows: Iterable[dict], n_history: int, block_turns: int
) -> Iterator[tuple[int, list]]:
    """Yield each block's start position and its turns, including context.

    Conversations without preassigned blocks are split here.
    """
    for (_, block), group in groupby(rows, itemgetter("conv_id", "block")):
        if block is not None:
            yield block * block_turns, list(group)
            continue
        numbered = (turn | {"place": position} for position, turn in enumerate(group))
        context = []
        while new_turns := list(islice(numbered, block_turns)):
            turns = context + new_turns
            yield new_turns[0]["place"], turns
            history_cutoff = new_turns[-1]["place"] - n_history
            context = [
                turn
                for turn in turns
                if _is_system(turn) or turn["place"] > history_cutoff
            ]


def _is_system(turn: dict) -> bool:
    return turn["place"] == 0 and turn["role"] == "system"


def _format_windows(
    vocabulary: Vocabulary, budget: WindowBudget, block_turns: int, rows: Iterable[dict]
) -> Iterator[dict]:
    rendered = _render_turns(vocabulary, rows)
    for block_start, turns in _iter_blocks(rendered, budget.history_turns, block_turns):
        n_system = int(_is_system(turns[0]))
        system, dialogue = turns[:n_system], turns[n_system:]
        first_new = sum(turn["place"] < block_start for turn in dialogue)
        available_tokens = budget.max_tokens - sum(turn["n"] for turn in system)
        spans = list(
            compute_window_spans(
                [turn["n"] for turn in dialogue], first_new, available_tokens, budget
            )
        )
        is_whole = block_start == 0 and len(turns) < block_turns and len(spans) <= 1
        for history_start, start, end in spans or [(0, 0, 0)]:
            context = system + dialogue[history_start:start]
            new_turns = dialogue[start:end]
            if block_start == 0 and start == 0:
                context, new_turns = [], system + new_turns
            yield _window(context, new_turns) | {"is_whole": is_whole}


def _render_turns(vocabulary: Vocabulary, turns: Iterable[dict]) -> Iterator[dict]:
    """Add each turn's chat template rendering (``form``) and token count (``n``)."""
    tokenizer, count_cache = None, {}
    for turn in turns:
        tokenizer = tokenizer or vocabulary.load()
        if len(count_cache) > _PRE_TOKEN_CACHE_SIZE:
            count_cache.clear()
        rendered = render_turn(turn["role"], turn["text"])
        pre_tokens = tokenizer.pre_tokens(rendered.formatted)
        uncached = list(set(pre_tokens).difference(count_cache))
        count_cache.update(zip(uncached, tokenizer.count_pieces(uncached)))
        yield turn | {"form": rendered, "n": sum(map(count_cache.get, pre_tokens))}


def _window(context: list[dict], new_turns: list[dict]) -> dict:
    turns = context + new_turns
    rendered_turns = [turn["form"] for turn in turns]
    offsets = accumulate((len(turn.formatted) for turn in rendered_turns), initial=0)
    new_with_offsets = islice(zip(turns, rendered_turns, offsets), len(context), None)
    return {
        "conv_id": new_turns[0]["conv_id"],
        "first_turn": new_turns[0]["place"],
        "n_context": len(context),
        "n_new": len(new_turns),
        "n_tokens": sum(turn["n"] for turn in turns),
        "formatted": "".join(turn.formatted for turn in rendered_turns),
        "loss_spans": [
            {"start": offset + rendered.start, "end": offset + rendered.end}
            for turn, rendered, offset in new_with_offsets
            if turn["role"] == "assistant"
        ],
    }


def _digest_conversation(windows: Iterable[dict]) -> dict:
    """Compute digests and totals for one conversation. Its windows must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(loss_chars=0)
    for window in windows:
        formatted = window["formatted"]
        for role, text in islice(parse_turns(formatted), window["n_context"], None):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals.update(formatted_chars=len(formatted), n_windows=1)
        totals["max_window_tokens"] = max(
            totals["max_window_tokens"], window["n_tokens"]
        )
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": window["conv_id"], **totals, **digests}


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, converting Arrow data in small chunks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_chunks = (
            batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(chain.from_iterable(input_chunks))
        while output_chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)
