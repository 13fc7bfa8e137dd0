"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of
each form its completion, with a loss mask that marks the tokens the model would have generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propmart.llm import arrays
from propmart.llm.tasks import Columns, map_batches
from propmart.llm.tokens import load_tokenizer, broadcast_tokenizer
from propmart.operators.skew import aggregate_per_group

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)
_MAX_BATCH_ROWS = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``start``, role, newline, text, ``end``, newline.

    The two markers are assigned the first two ids after the tokenizer's vocabulary. Markers and
    special tokens that appear in the text are encoded as plain text, which prevents turn injection.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    The prompt ends before the first turn that differs in role or text, or exists on only one side.
    The result has ``conv_id``, ``part``, ``shared_turns``, the rendered ``prompt``, ``chosen`` and
    ``rejected``, their ``_ids``, a ``_mask`` per completion, and a ``status``:

    * ``ok`` if both completions have a turn of the trained role;
    * ``identical`` if the conversations are equal, so both completions are empty;
    * ``no_reply`` otherwise, for example when the conversation is missing from one table.

    Each row covers ``part_turns`` turn numbers, so a typical pair is a single row with ``part`` 0
    and a very long one never has to fit in one task. Concatenate its parts per column to rebuild it.

    Null roles become ``unknown`` and null texts become empty. Rows with a null ``conv_id`` or
    ``turn`` are dropped. Turns are deduplicated by keeping the first row ordered by role and text.
    Other columns are ignored, and empty inputs produce no rows.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"), True)
    split_fn = partial(
        _split_at_divergence, role=template.trained_role, part_turns=part_turns
    )
    parts = aggregate_per_group(turns, ["conv_id"], split_fn)

    tokenizer = broadcast_tokenizer(chosen.sparkSession, tokenizer_file)
    token_fields = [f"{name}_ids ARRAY<INT>" for name in _SECTIONS]
    token_fields += [f"{name}_mask ARRAY<BOOLEAN>" for name in _SIDES]
    tokenize_fn = partial(_tokenize_batches, shared=tokenizer, template=template)
    tokenized = map_batches(
        parts, tokenize_fn, ", ".join([parts.schema.toDDL(), *token_fields])
    )
    return tokenized.withColumns(
        {name: _render_turns(name, template) for name in _SECTIONS}
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    message_sql = (
        "struct(nvl(string(role), 'unknown') AS role, nvl(string(text), '') AS text)"
    )
    valid_turns = conversations.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    return valid_turns.selectExpr(
        "conv_id", "bigint(turn) AS turn", f"{message_sql} AS {side}"
    )


def _split_at_divergence(turns: DataFrame, role: str, part_turns: int) -> DataFrame:
    """Collect turns into ``prompt``, ``chosen`` and ``rejected`` arrays per pair and part."""
    aligned = turns.groupBy("conv_id", "turn").agg(
        *(F.min(side).alias(side) for side in _SIDES)
    )
    last_replies = (
        F.max(F.when(F.col(side)["role"] == role, F.col("turn"))).alias(f"last_{side}")
        for side in _SIDES
    )
    divergence_points = aligned.groupBy("conv_id").agg(
        F.expr("min(turn) FILTER (WHERE NOT chosen <=> rejected) AS fork"),
        *last_replies,
    )
    status_sql = """CASE WHEN fork IS NULL THEN 'identical'
        WHEN last_chosen >= fork AND last_rejected >= fork THEN 'ok' ELSE 'no_reply' END"""
    annotated = aligned.join(divergence_points, "conv_id").selectExpr(
        *("conv_id", "turn", *_SIDES),
        f"turn DIV {part_turns} AS part",
        f"{status_sql} AS status",
        "fork IS NULL OR turn < fork AS shared",
    )

    def collect_turns(side: str, condition: str) -> Column:
        filter_sql = f"FILTER (WHERE {condition} AND {side} IS NOT NULL)"
        return F.expr(
            f"sort_array(collect_list(struct(turn, {side})) {filter_sql}).{side}"
        )

    return annotated.groupBy("conv_id", "part", "status").agg(
        F.expr("count_if(shared) AS shared_turns"),
        collect_turns("chosen", "shared").alias("prompt"),
        *(collect_turns(side, "NOT shared").alias(side) for side in _SIDES),
    )


def _render_turns(turns: str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        start = F.lit(template.start)
        end = F.lit(f"{template.end}\n")
        return F.concat(start, turn["role"], F.lit("\n"), turn["text"], end)

    return F.array_join(F.transform(turns, render_turn), "")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, template: ChatTemplate
) -> Iterator[Columns]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or load_tokenizer(shared)
        tokenizer.encode_special_tokens = True
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            rows = batch.slice(start, _MAX_BATCH_ROWS)
            columns = dict(zip(rows.column_names, rows.columns))
            for name in _SECTIONS:
                encoded = _encode_turns(rows[name], tokenizer, template.trained_role)
                columns[f"{name}_ids"], columns[f"{name}_mask"] = encoded
            yield columns


def _encode_turns(
    turn_lists: pa.Array, tokenizer: Tokenizer, trained_role: str
) -> list[pa.Array]:
    """Return each turn list's token ids and a loss mask covering replies and their end markers."""

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    roles, texts = (field.to_pylist() for field in turn_lists.flatten().flatten())
    start_id, [newline_ids] = tokenizer.get_vocab_size(), encode(["\n"])
    segments, segment_mask = [], []
    for role, header, body in zip(
        roles, encode([f"{role}\n" for role in roles]), encode(texts)
    ):
        segments += [[start_id, *header], [*body, start_id + 1], newline_ids]
        segment_mask += [False, role == trained_role, False]

    sizes = np.fromiter(map(len, segments), np.int64)
    bounds = arrays.sizes_to_bounds(sizes)[
        3 * arrays.sizes_to_bounds(turn_lists.value_lengths().to_numpy())
    ]
    ids = np.fromiter(chain.from_iterable(segments), np.int32)
    mask = np.repeat(np.array(segment_mask, bool), sizes)
    return [
        pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        for values in (ids, mask)
    ]
