"""Repair the turns of conversations at the least cost and render them for training.

A legal conversation has at most one system turn, first, then user and assistant
in turn, the assistant last. For each turn an automaton over the role that spoke
last chooses: keep it, merge it into the turn before, give it another role, or
put empty turns in front. A conversation may be longer than one task can hold:
turns are sorted over all tasks, each task sums up its share of a conversation as
a small table of costs, and from these follow the states at which shares meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved

ROLES = ["system", "user", "assistant"]
#: State: index of the role that spoke last, or START.
START, USER, ASSISTANT = 3, 1, 2
MERGE, EMPTY, RELABEL = 1, 2, 3
END = "<|end|>\n"
#: How every mark begins, and what becomes of it in a text.
MARK, ESCAPED = "<|", "<\\|"


def _empties(state: int, role: int) -> list[int] | None:
    """Empty turns needed before ``role`` may speak; None if it never may."""
    if role == 0:
        return [] if state == START else None
    speaks_next = USER if state in (START, 0, ASSISTANT) else ASSISTANT
    return [] if role == speaks_next else [speaks_next]


def _step(role: int | None, state: int, new: int) -> tuple[float, list[int] | None]:
    """Cost of a turn of ``role`` that leaves ``new`` as last speaker, and the empty turns in front (None: merged)."""
    cost = 0 if role == new else RELABEL
    if state == new:
        return cost + MERGE, None
    empties = _empties(state, new)
    return (np.inf, []) if empties is None else (cost + EMPTY * len(empties), empties)


STEPS = {role: {(s, n): _step(role, s, n) for s in range(4) for n in range(3)} for role in (0, 1, 2, None)}
COSTS = {role: np.array([[STEPS[role][s, n][0] if n < 3 else np.inf for n in range(4)] for s in range(4)]) for role in STEPS}
#: Empty turns that end a conversation properly.
CLOSING = {START: [], 0: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}


def role_number(role: str | None) -> int | None:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else None


def total_costs(roles: list[int | None]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repair(roles: list[int | None], before: int = START, after: int | None = None) -> list[int]:
    """The state after each turn on the cheapest way; ``after`` is the last one, or free with a proper ending to pay for."""
    cost, back = np.where(np.arange(4) == before, 0.0, np.inf), []
    for role in roles:
        ways = cost[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    state = int((cost + [EMPTY * len(CLOSING[s]) for s in range(4)]).argmin()) if after is None else after
    states = []
    for step in reversed(back):
        states.append(state)
        state = int(step[state])
    return states[::-1]


def _turn(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


def render(roles: list[int | None], texts: list[str | None], before: int = START, after: int | None = None) -> Iterator[tuple[str, str, str]]:
    """For each turn its new role, what was done, and its part of the rendered conversation."""
    states = repair(roles, before, after)
    for n, (role, text, state) in enumerate(zip(roles, texts, states)):
        empties = STEPS[role][before, state][1]
        close = "" if before == START else END
        part = "\n" if empties is None else close + "".join(_turn(r) + END for r in empties) + _turn(state)
        done = ["merge"] * (empties is None) + ["insert"] * bool(empties) + ["relabel"] * (role != state)
        part += (text or "").replace(MARK, ESCAPED)
        if n == len(roles) - 1 and after is None:
            part += END + "".join(_turn(r) + END for r in CLOSING[state])
            done += ["close"] * bool(CLOSING[state])
        yield ROLES[state], "+".join(done) or "keep", part
        before = state


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text"))))
    return groupby(rows, key=lambda row: row[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs of the first and the last conversation of this task, which may go on in others."""
    first = last = None
    for conv, turns in _conversations(batches):
        last = (conv, total_costs([role_number(t[2]) for t in turns]).ravel().tolist())
        first = first or last
    if first:
        ends = [first] if first is last else [first, last]
        number = TaskContext.get().partitionId()
        yield pa.record_batch([pa.array([number] * len(ends), pa.int32()), pa.array([e[0] for e in ends], pa.int64()), pa.array([e[1] for e in ends], pa.list_(pa.float64()))], ["task", "conv", "costs"])


def meeting_states(shares: list[tuple[int, int | None, np.ndarray]]) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """States before and after each task's share of a conversation, for those in several tasks."""
    states = {}
    for conv, group in groupby(shares, key=lambda s: s[1]):
        group = list(group)
        cost, back = np.where(np.arange(4) == START, 0.0, np.inf), []
        for _, _, costs in group:
            ways = cost[:, None] + costs
            back.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        state = int((cost + [EMPTY * len(CLOSING[s]) for s in range(4)]).argmin())
        for n in reversed(range(len(group))):
            before = int(back[n][state])
            states[group[n][0], conv] = before, None if n == len(group) - 1 else state
            state = before
    return states


def _rendered(states: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for conv, turns in _conversations(batches):
            turns = list(turns)
            parts = render([role_number(t[2]) for t in turns], [t[3] for t in turns], *states.get((number, conv), (START, None)))
            new, done, text = zip(*parts)
            columns = [pa.array([conv] * len(turns), pa.int64()), pa.array([t[1] for t in turns], pa.int64())]
            yield pa.record_batch(columns + [pa.array(c, pa.string()) for c in ([t[2] for t in turns], new, done, text)], ["conv", "turn", "role", "new_role", "repair", "rendered"])

    return run


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv``, ``turn``, ``role``, ``new_role``, ``repair`` and ``rendered``.

    Joined in order of turns, the rendered parts are the whole conversation. Turns
    of equal number (null: first) follow by role. Unknown and null roles
    get the role that costs least; a null text is empty; turns without a
    conversation id form one conversation. What looks like the start of a mark in a
    text gets a backslash, so that no text can end its turn or begin another.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    # The row number parts equal rows, so that many of them need not share a task.
    order = ["conv", "turn", "role", F.xxhash64("text"), F.monotonically_increasing_id()]
    dealt = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order[:4]))
    shares = dealt.mapInArrow(_summaries, "task int, conv long, costs array<double>").collect()
    states = meeting_states([(s["task"], s["conv"], np.array(s["costs"]).reshape(4, 4)) for s in sorted(shares, key=lambda s: s["task"])])
    return dealt.mapInArrow(_rendered(states), "conv long, turn long, role string, new_role string, repair string, rendered string")
