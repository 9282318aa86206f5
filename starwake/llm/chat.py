"""Format conversations as training text: repair roles at minimum cost, then apply a chat template.

The number of turns a task collects is bounded, so longer conversations are split into parts. For
each part, the repair cost is computed between every pair of states in the role state machine.
The minimum-cost path is found from these small cost tables, and each part is then repaired between
its entry and exit states. The total cost equals that of repairing the unsplit conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.llm.role_repair import (
    ASSISTANT,
    FINAL_ROLE,
    ALLOWED_TRANSITIONS,
    START,
    Costs,
    find_min_cost_repairs,
)
from starwake.llm.tables import text_or_empty
from starwake.operators.ranking import rank_all
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize

TURNS_PER_PART = 2_000
_ROWS_PER_BATCH = 256

_RENDERED_SCHEMA = (
    "conv_id long, part int, text string, assistant_spans array<struct<start: long, end: long>>,"
    " n_turns long, n_merged long, n_relabelled long, n_inserted long, repair_cost long"
)


class Template(NamedTuple):
    """Chat template: the prefix and suffix of each turn, and the separator for merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


@frees_scratch
def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    costs: Costs = Costs(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into one row per conversation and ``part``.

    A conversation of up to ``turns_per_part`` turns has only part 0; for a longer one, concatenate
    ``text`` in part order. ``assistant_spans`` holds the code point ranges of assistant text, for
    use as a loss mask. The remaining columns count the rendered turns and applied edits.

    Turns are ordered by ``turn``, nulls last, then by role and text. Rows are deduplicated, and
    rows with a null ``conv_id`` are dropped. Roles are trimmed and lower-cased; null or unknown
    roles are relabelled. Null text is treated as empty.
    """
    message = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        lower(trim("role")).alias("role"),
        text_or_empty(),
    )
    messages = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"), message.alias("message")
    )
    turn_counts = messages.groupBy("conv_id").count()
    long_chats = broadcast_if_small(
        materialize(turn_counts.where(col("count") > turns_per_part))
    )

    unsplit = messages.join(long_chats, "conv_id", "anti").withColumn("part", lit(0))
    parts = _group_messages(unsplit).withColumns(
        {"entry": lit(START), "exit": lit(FINAL_ROLE)}
    )
    parts = parts.withColumn("is_last", lit(True))
    if not long_chats.isEmpty():
        ranked = rank_all(
            messages.join(long_chats, "conv_id", "semi").distinct(),
            "conv_id",
            ["message"],
        )
        split = ranked.withColumn("part", expr(f"int((rank - 1) div {turns_per_part})"))
        parts = parts.unionByName(
            _with_states(materialize(_group_messages(split)), costs)
        )

    return _flat_map_rows(parts, partial(_render, template, costs), _RENDERED_SCHEMA)


def _group_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_set("message"))
    return messages.groupBy("conv_id", "part").agg(sorted_messages.alias("messages"))


def _with_states(parts: DataFrame, costs: Costs) -> DataFrame:
    """Add each part's entry and exit states on the minimum-cost repair path."""
    transitions = _flat_map_rows(
        parts.select("conv_id", "part", col("messages.role").alias("roles")),
        partial(_compute_transitions, costs),
        "conv_id long, part int, entry string, exit string, cost long",
    )
    sorted_transitions = sort_array(
        collect_list(struct("part", "entry", "exit", "cost"))
    )
    best_transitions = _flat_map_rows(
        transitions.groupBy("conv_id").agg(sorted_transitions.alias("crossings")),
        _find_min_cost_path,
        "conv_id long, part int, entry string, exit string, is_last boolean",
    )
    return parts.join(best_transitions, ["conv_id", "part"])


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, keeping only the columns in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                output_rows = [
                    output_row for row in input_rows for output_row in func(row)
                ]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _compute_transitions(costs: Costs, part: dict) -> Iterator[dict]:
    for entry_state in ALLOWED_TRANSITIONS:
        for exit_state, repair in find_min_cost_repairs(
            part["roles"], costs, entry_state
        ).items():
            yield part | {"entry": entry_state, "exit": exit_state, "cost": repair.cost}


def _find_min_cost_path(chat: dict) -> Iterator[dict]:
    # Maps (parts processed, resulting state) to (minimum cost, last transition).
    best = {(0, START): (0, None)}
    for transition in chat["crossings"]:
        if prev := best.get((transition["part"], transition["entry"])):
            key = (transition["part"] + 1, transition["exit"])
            cost = prev[0] + transition["cost"]
            if key not in best or cost < best[key][0]:
                best[key] = cost, transition
    last_part = chat["crossings"][-1]["part"]
    _, transition = best[last_part + 1, FINAL_ROLE]
    while transition:
        yield transition | {
            "conv_id": chat["conv_id"],
            "is_last": transition["part"] == last_part,
        }
        _, transition = best[transition["part"], transition["entry"]]


def _render(template: Template, costs: Costs, part: dict) -> Iterator[dict]:
    """Render one part. Closing a turn is deferred because the next part may merge into it."""
    roles = [message["role"] for message in part["messages"]]
    repair = find_min_cost_repairs(roles, costs, part["entry"])[part["exit"]]
    messages = iter(part["messages"])
    is_open = part["entry"] != START
    text, spans, counts = "", [], Counter()
    for action, role in repair.edits():
        message = {"role": role, "text": ""} if action == "insert" else next(messages)
        if action == "merge":
            text += template.joiner
        else:
            text += (template.closing if is_open else "") + template.opening.format(
                role=role
            )
        if role == ASSISTANT and message["text"]:
            spans.append({"start": len(text), "end": len(text) + len(message["text"])})
        text += message["text"]
        is_open = True
        counts["n_turns"] += action != "merge"
        counts["n_merged"] += action == "merge"
        counts["n_relabelled"] += role != message["role"]
        counts["n_inserted"] += action == "insert"
    if part["is_last"]:
        text += template.closing
    yield {
        **part,
        **counts,
        "text": text,
        "assistant_spans": spans,
        "repair_cost": repair.cost,
    }
