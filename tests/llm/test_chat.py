"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

import pytest

from starwake.llm import queries
from starwake.llm.chat import Template, format_chats
from starwake.llm.role_repair import FINAL_ROLE, Costs, find_min_cost_repairs
from starwake.llm.tables import SCHEMAS
from tests.llm.corpora import sample
from tests.support import get_data_dir, collect_rows, table

BRACKET_TEMPLATE = Template("[{role}:", "]", "+")
VALID_CHAT_PATTERN = re.compile(
    r"(\[system:[^\]]*\])?(\[user:[^\]]*\]\[assistant:[^\]]*\])+"
)


def collect_formatted_chats(spark, rows, **options):
    turns = table(spark, SCHEMAS["conversations"], rows).selectExpr(
        "*", "7 AS part", "7 AS rank"
    )
    chats = format_chats(turns, BRACKET_TEMPLATE, **options).orderBy("conv_id", "part")
    return chats.toArrow().to_pylist()


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all valid role sequences and ordered turn alignments."""

    @cache
    def alignment_cost(remaining_roles, target_roles):
        if not target_roles:
            return 10**6 if remaining_roles else 0
        match_costs = (
            costs.merge * (n - 1)
            + costs.relabel
            * sum(role != target_roles[0] for role in remaining_roles[:n])
            + alignment_cost(remaining_roles[n:], target_roles[1:])
            for n in range(1, len(remaining_roles) + 1)
        )
        return min(
            [
                costs.insert + alignment_cost(remaining_roles, target_roles[1:]),
                *match_costs,
            ]
        )

    return min(
        alignment_cost(roles, prefix + ("user", "assistant") * num_pairs)
        for prefix in [(), ("system",)]
        for num_pairs in range(1, len(roles) + 2)
    )


@pytest.mark.parametrize("costs", [Costs(), Costs(5, 9, 1), Costs(9, 1, 5)])
def test_repair_cost_is_minimal_for_all_short_chats(costs):
    for length in range(6):
        for roles in product(["system", "user", "assistant", None], repeat=length):
            assert find_min_cost_repairs(roles, costs)[
                FINAL_ROLE
            ].cost == brute_force_min_cost(roles, costs)


def test_handles_each_repair_type_and_edge_case_rows(spark):
    rows = [(1, 0, "system", "s"), (1, 1, " User", "😀"), (1, 2, "assistant", "a")] * 2
    rows += [(2, 0, "user", "p"), (2, 0, "user", "q"), (2, None, "assistant", "a")]
    rows += [(3, 5, "user", None), (3, 9, None, "a"), (4, 0, "system", "s")]
    rows += [(5, 0, "assistant", "x" * 10**6), (None, 0, "user", "lost")]
    chats = collect_formatted_chats(spark, rows)
    metric_columns = (
        "n_turns",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "repair_cost",
    )
    assert [(chat["text"], *map(chat.get, metric_columns)) for chat in chats] == [
        ("[system:s][user:😀][assistant:a]", 3, 0, 0, 0, 0),
        ("[user:p+q][assistant:a]", 2, 1, 0, 0, 2),
        ("[user:][assistant:a]", 2, 0, 1, 0, 3),
        ("[user:s][assistant:]", 2, 0, 1, 1, 7),
        (f"[user:][assistant:{'x' * 10**6}]", 2, 0, 0, 1, 4),
    ]
    assert chats[0]["assistant_spans"] == [{"start": 29, "end": 30}]


def test_splitting_long_chats_preserves_validity_turns_and_cost(spark):
    rng = random.Random(3)
    roles = [
        rng.choices(["user", "assistant", "system", "tool"], k=n) for n in range(1, 40)
    ]
    rows = [
        (conv_id, 10 * turn, role, str(turn))
        for conv_id, chat in enumerate(roles)
        for turn, role in enumerate(chat)
    ]
    texts, costs = defaultdict(str), defaultdict(int)
    for part in collect_formatted_chats(spark, rows + rows[::5], turns_per_part=4):
        assert len(re.findall(r"\d+", part["text"])) <= 4
        texts[part["conv_id"]] += part["text"]
        costs[part["conv_id"]] += part["repair_cost"]
    for conv_id, chat in enumerate(roles):
        assert VALID_CHAT_PATTERN.fullmatch(texts[conv_id])
        assert re.findall(r"\d+", texts[conv_id]) == [
            str(turn) for turn in range(len(chat))
        ]
        assert costs[conv_id] == find_min_cost_repairs(chat, Costs())[FINAL_ROLE].cost


def test_sample_chat_repairs_only_insert_final_assistant_turn(spark):
    turns = sorted(sample("conversations", "conv_id", "turn", "role"))
    ends_with_user = {conv_id: role == "user" for conv_id, _, role in turns}
    chats = queries.chat_formatting(spark, get_data_dir("sf0.01"))
    assert sorted(
        collect_rows(chats.select("conv_id", "n_inserted", "n_merged", "n_relabelled"))
    ) == [
        (conv_id, needs_insert, 0, 0)
        for conv_id, needs_insert in ends_with_user.items()
    ]


def test_empty_input_returns_no_chats(spark):
    assert collect_formatted_chats(spark, []) == []
