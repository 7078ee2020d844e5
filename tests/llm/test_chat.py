"""Tests for chat role repair and rendering. All chats are synthetic."""

import random
import re
from itertools import product

import pytest

from roadledger.llm.chat import (
    ROLES,
    START,
    RoleAutomaton,
    RepairCosts,
    ChatTemplate,
    format_chats,
)
from tests.llm.building import table

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
VALID_ROLE_PATTERN = re.compile(r"s?ua(ua|ta)*")
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def find_min_cost_brute_force(roles: tuple) -> float:
    """Return the minimum repair cost over all role assignments, turn merges and insertions that yield a valid chat."""
    valid_chats = [
        "".join(parts)
        for n in range(len(roles) + 1)
        for parts in product(["ua", "sua"], *[["ua", "ta"]] * n)
    ]

    def count_min_insertions(messages: str) -> float:
        pattern = re.compile(".*".join(messages))
        return min(
            (len(chat) - len(messages) for chat in valid_chats if pattern.search(chat)),
            default=float("inf"),
        )

    costs = []
    for labels, merge_flags in product(
        product("suat", repeat=len(roles)),
        product([False, True], repeat=len(roles) - 1),
    ):
        if all(a == b for a, b, merge in zip(labels, labels[1:], merge_flags) if merge):
            relabel_cost = sum(
                1 if role is None else 3 * (role[0] != label)
                for role, label in zip(roles, labels)
            )
            messages = "".join(
                label
                for label, merge in zip(labels, (False, *merge_flags))
                if not merge
            )
            costs.append(
                relabel_cost + sum(merge_flags) + 2 * count_min_insertions(messages)
            )
    return min(costs)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_repair_yields_valid_roles_at_minimum_cost(length):
    automaton = RoleAutomaton(RepairCosts())
    for roles in product(ROLES, repeat=length):
        chat = automaton.render(
            [{"role": ROLES.index(role)} for role in roles],
            START,
            None,
            BRACKET_TEMPLATE,
        )
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in chat["roles"]))
        assert chat["cost"] == find_min_cost_brute_force(roles), roles


def test_format_chats_handles_edge_case_turns(spark):
    rows = [
        (1, None, "assistant", "hi"),
        (1, 1, " USER", "a"),
        (1, 1, " USER", "a"),
        (1, 2, "user", None),
        (1, 3, None, "end"),
    ]
    rows += [(None, 5, "user", "x" * 500_000)]
    turns = table(
        spark, [(*row, 1, "k") for row in rows], f"{TURN_SCHEMA}, part int, key string"
    )
    chats = {
        row.conv_id: row
        for row in format_chats(turns, template=BRACKET_TEMPLATE).collect()
    }
    assert (
        chats[1][1:7] == (0, 4, 1, 1, 1, 4.0)
        and chats[1].text == "[user:][assistant:hi][user:a+][assistant:end]"
    )
    assert chats[None].text == f"[user:{'x' * 500_000}][assistant:]"
    assert format_chats(turns.limit(0)).collect() == []


def test_splitting_long_conversation_preserves_repair_cost(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        (conv, min(n, 200), rng.choice(ROLES), f"<{n}>")
        for conv in (1, None)
        for n in range(300)
    ]
    turns = table(spark, rows, TURN_SCHEMA)
    unsplit_chats = {
        row.conv_id: row
        for row in format_chats(turns, template=BRACKET_TEMPLATE).collect()
    }
    parts = (
        format_chats(turns, template=BRACKET_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )
    for conv_id, chat in unsplit_chats.items():
        chat_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in chat_parts)
        assert [part.part for part in chat_parts] == list(
            range(len(chat_parts))
        ) and max(part.n_turns for part in chat_parts) < 20
        assert sum(part.cost for part in chat_parts) == chat.cost and re.findall(
            "<.*?>", text
        ) == re.findall("<.*?>", chat.text)
        assert re.fullmatch(
            r"(\[\w+:[^][]*\])+", text
        ) and VALID_ROLE_PATTERN.fullmatch("".join(re.findall(r"\[(.)", text)))
