"""Repairing the order of roles in conversations at the least cost, and rendering them.

A conversation may open with a system turn; user and assistant then take turns, the
user first. Turns that break this order are merged with the one before, given
another role, or separated by an empty turn. Dynamic programming over the last role
finds the cheapest repair. Long conversations are cut into parts of some hundred
turns: each part first tells what it costs from and to any role, so that parts are
repaired apart and still give the best repair of the whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 500
#: So many first characters of a text order turns with equal number and role; a digest orders the rest.
TEXT_START = 200
#: States: nothing yet, and the role of the last turn.
ROLES = ("", "system", "user", "assistant")
AFTER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1


def _moves(role: str) -> list[tuple[int, int, int, tuple[str, ...]]]:
    """(state, new state, cost, roles opened) for each way to take in a turn; NAME is the cost of a role that was unknown."""
    out = []
    for a, state in enumerate(ROLES):
        for new in AFTER[state]:
            out.append((a, ROLES.index(new), 0 if new == role else RELABEL if role in ROLES[1:] else NAME, (new,)))
            if role in AFTER[new]:
                out.append((a, ROLES.index(role), INSERT, (new, role)))
        if role == state and role:
            out.append((a, a, MERGE, ()))
    return sorted(out, key=lambda m: m[2])


MOVES = {role: _moves(role) for role in (*ROLES[1:], "")}


def _forward(roles: list[str], start: np.ndarray) -> tuple[np.ndarray, list[list]]:
    """Least cost of each state after the turns, and the move that led to each state at each turn."""
    cost, steps = list(start), []
    for role in roles:
        new, via = [np.inf] * len(ROLES), [None] * len(ROLES)
        for move in MOVES[role if role in ROLES else ""]:
            if cost[move[0]] + move[2] < new[move[1]]:
                new[move[1]], via[move[1]] = cost[move[0]] + move[2], move
        cost = new
        steps.append(via)
    return np.array(cost), steps


def _from(state: int) -> np.ndarray:
    return np.where(np.arange(len(ROLES)) == state, 0.0, np.inf)


def repair_roles(roles: list[str], start: int = 0, end: int | None = None) -> tuple[float, list[tuple[str, ...]]]:
    """Least cost, and the roles that each turn opens; a turn that opens none joins the one before."""
    cost, steps = _forward(roles, _from(start))
    state = int(np.argmin(cost)) if end is None else end
    total, opened = float(cost[state]), []
    for via in reversed(steps):
        opened.append(via[state][3])
        state = via[state][0]
    return total, opened[::-1]


def _part_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost of each part from every state to every state."""
    for rows in batches:
        costs = [list(itertools.chain(*(_forward(list(roles), _from(s))[0] for s in range(len(ROLES))))) for roles in rows["roles"]]
        yield rows[["conv_id", "part"]].assign(costs=costs)


def _part_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last state of each part in the cheapest repair of its conversation."""
    for rows in batches:
        found = []
        for parts in rows["parts"]:
            cost, sources = _from(0), []
            for part in parts:
                ways = cost[:, None] + np.array(part["costs"]).reshape(len(ROLES), -1)
                sources.append(ways.argmin(0))
                cost = ways.min(0)
            state, ends = int(np.argmin(cost)), []
            for source, part in zip(reversed(sources), reversed(parts), strict=True):
                ends.append({"part": part["part"], "first": int(source[state]), "last": state, "final": not ends})
                state = int(source[state])
            found.append(ends)
        yield rows[["conv_id"]].assign(ends=found)


def _rendered(turns: list[dict], first: int, last: int, final: bool) -> tuple[int, int, int, str]:
    cost, opened = repair_roles([t["role"] for t in turns], first, last)
    pieces, n = [], 0
    for turn, roles in zip(turns, opened, strict=True):
        for role in roles:
            pieces.append(("<|end|>\n" if n or first else "") + f"<|{role}|>\n")
            n += 1
        pieces.append(turn["text"] if roles else "\n" + turn["text"])
    return len(turns), n, int(cost), "".join([*pieces, "<|end|>\n" if final else ""])


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = [_rendered(*row) for row in zip(rows["turns"], rows["first"], rows["last"], rows["final"], strict=True)]
        yield pd.concat([rows[["conv_id", "part"]].reset_index(drop=True), pd.DataFrame(
            out, columns=["n_turns", "n_rendered", "cost", "rendered"])], axis=1)


def _in_parts(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the part they belong to, PART_TURNS rows each.

    All turns are sorted across partitions. A turn's place is its place in the partition
    plus the turns that its conversation has in earlier ones, so no task needs a whole conversation.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "start", "digest", "row"]
    ordered = turns.withColumns({"start": F.left("text", F.lit(TEXT_START)), "digest": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")).checkpoint()
    slices = ordered.groupBy("conv_id", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("conv_id").alias("id"), F.col("slice").alias("of_slice"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    met = ordered.join(slices, ordered["conv_id"].eqNullSafe(slices["id"]) & (ordered["slice"] == slices["of_slice"]))
    place = F.col("at") + F.col("shift")
    return met.select("conv_id", F.floor(place / PART_TURNS).cast("long").alias("part"), F.struct(place.alias("place"), "role", "text").alias("turn"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired conversations as text, with <|role|> before and <|end|> after each turn.

    conversations needs conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, equal numbers by role and start of the text, null numbers last;
    a null role is unknown and a null text empty. Rows without conv_id form one
    conversation. Returns a row for each part of PART_TURNS turns: conv_id,
    part, n_turns, n_rendered, cost and rendered; the parts of a conversation, in
    order, make up its text.
    """
    parts = _in_parts(conversations).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns")).checkpoint()
    kind = parts.schema["conv_id"].dataType.simpleString()
    costs = parts.select("conv_id", "part", F.col("turns.role").alias("roles")).mapInPandas(
        _part_costs, f"conv_id {kind}, part long, costs array<double>")
    whole = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    ends = whole.mapInPandas(
        _part_ends, f"conv_id {kind}, ends array<struct<part:long,first:int,last:int,final:boolean>>").select(
        F.col("conv_id").alias("id"), F.inline("ends").alias("of_part", "first", "last", "final"))
    met = parts.join(ends, parts["conv_id"].eqNullSafe(ends["id"]) & (parts["part"] == ends["of_part"]))
    return met.select("conv_id", "part", "turns", "first", "last", "final").mapInPandas(
        _render, f"conv_id {kind}, part long, n_turns long, n_rendered long, cost long, rendered string")
