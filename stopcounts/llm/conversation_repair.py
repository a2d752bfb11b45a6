"""Find broken conversations and the cheapest edits that make them proper ones.

A proper conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  A turn may be kept (K), deleted (D, always for blank
and repeated turns) or given the other side's role (R), and an empty turn may be
inserted (I).  Each edit has a cost, and the costs make a lattice: one layer for
each turn, one node in it for each role that the last turn so far may have.

The shortest path is found by an auction.  Every node has a price, at most the
price of any next node plus the cost of the edit between them.  A path starts at
the origin and is extended by the arc that is tight; where none is, the price of
its last node rises to the best offer and the path shrinks by one arc.  When it
reaches the end, the origin's price is the distance.  Of the tight arcs between
nodes with final prices, the edits with the least letters are then traced.

Conversations are read as sorted streams: a first one of short codes, one for each
turn, to find the edits, and a second one of the texts to apply them.  A task
never holds the texts of a conversation.  Long ones are solved in blocks of turns,
from the last to the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
BLOCK_TURNS = 16

# States between turns: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

# One letter for each turn: its role's initial (o for others), in upper case when
# it is truncated; x when it must go.  The end mark follows the last turn.
KEPT_AS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
END = "."
FAULTS = ("blank", "duplicate", "truncated")
SPACES = " \t\n\v\f\r"


def _arcs(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, layers ahead, next state) for a node, the least letter first."""
    insert = ("I", COSTS["I"], 0, NEXT[state])
    if turn == END:
        return [("", 0, 1, state), insert] if state in (START, ASSISTANT) else [insert]
    found = [("D", COSTS["D"], 1, state), insert]
    if turn != "x":
        extra = TRUNCATED_COST if turn.isupper() else 0
        role = KEPT_AS.get(turn.lower())
        if role == NEXT[state] or (role == SYSTEM and state == START):
            found.append(("K", COSTS["K"] + extra, 1, role))
        found.append(("R", COSTS["R"] + extra, 1, NEXT[state]))
    return found


@lru_cache(maxsize=20_000)
def solve_block(turns: str, ahead: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state before ``turns``: distance to the end, edits and the state after them.

    ``ahead`` has the distance to the end from each state after the block.
    """
    goal = (len(turns) + 1, 0)
    arcs = {(k, s): [(e, c, (k + step, t)) for e, c, step, t in _arcs(turn, s)] for k, turn in enumerate(turns) for s in STATES}
    arcs |= {(len(turns), s): [("", cost, goal)] for s, cost in enumerate(ahead)}
    price = dict.fromkeys(arcs, 0) | {goal: 0}

    def settle(origin) -> int:
        """Raise prices by the auction until that of ``origin`` is its distance to the goal."""
        path = [origin]
        while path[-1] != goal:
            offer, best = min((cost + price[node], node) for _, cost, node in arcs[path[-1]])
            if price[path[-1]] < offer:
                price[path[-1]] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        return price[origin]

    def trace(node) -> tuple[str, int]:
        edits = ""
        while node[0] < len(turns):
            edit, node = next((e, n) for e, cost, n in arcs[node] if price[node] == cost + price[n] == cost + settle(n))
            edits += edit
        return edits, node[1]

    return tuple((settle((0, s)), *trace((0, s))) for s in STATES)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, ties by the least letters.

    ``turns`` has a letter for each turn, see ``KEPT_AS``.
    """
    turns += END
    blocks = [turns[k:k + BLOCK_TURNS] for k in range(0, len(turns), BLOCK_TURNS)]
    solved, base, ahead = [], 0, (0,) * len(STATES)
    for block in reversed(blocks):
        solved.append(solve_block(block, ahead))
        costs = [cost for cost, _, _ in solved[-1]]
        base += min(costs)  # blocks that differ in this alone are solved once
        ahead = tuple(cost - min(costs) for cost in costs)
    state, edits = START, []
    for found in reversed(solved):
        _, letters, state = found[state]
        edits.append(letters)
    return base + ahead[START], "".join(edits)


COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _per_conversation(batches: Iterable[pa.RecordBatch], work, texts: tuple[str, ...], size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Rows of ``work(key, rows)`` for each run of equal keys in the first column; ``texts`` are its last columns."""
    batches = iter(batches)
    if (head := next(batches, None)) is None:
        return
    schema = pa.schema([head.schema.field(0), *((c, pa.int64()) for c in COUNTS), *((c, pa.string()) for c in texts)])
    found = (work(key, rows) for key, rows in groupby(_rows(chain([head], batches)), key=itemgetter(0)))
    while held := list(islice(found, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _plan(key, turns: Iterator[tuple]) -> tuple:
    """Counts and edits of one conversation, from its (conv_id, turn, initial, fault) in order."""
    faults, numbers, first, last, illegal, before = dict.fromkeys(FAULTS, 0), 0, None, None, 0, None
    codes = bytearray()
    for _, number, initial, fault in turns:
        if initial is None:  # no turn, only the conversation's key
            continue
        if number is not None and number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if fault:
            faults[fault] += 1
        letter = initial if initial in KEPT_AS else "o"
        codes += {None: letter, "truncated": letter.upper()}.get(fault, "x").encode()
    gaps = last - first + 1 - numbers if numbers else 0
    return key, gaps, *faults.values(), illegal, *cheapest_edits(codes.decode())


def _repair(key, rows: Iterator[tuple]) -> tuple:
    """Apply the edits of one conversation; its plan comes first, its turns follow in order."""
    *plan, _, _ = next(rows)
    digest, state, between = hashlib.sha256(), START, ""
    for edit in plan[-1]:
        role, text = ("", "") if edit == "I" else next(rows)[-2:]
        if edit != "D":
            state = KEPT_AS[role[0]] if edit == "K" else NEXT[state]
            digest.update(f"{between}{role if edit == 'K' else NAMES[state]}:{text}".encode("utf-8", "surrogatepass"))
            between = "\n"
    return *plan, digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    number, those without one first; equal numbers by role, the beginning of the
    text and its digest.  A null role or text counts as one space; a row with
    neither is no turn, but its conversation appears, with zeros, no edits and the
    digest of an empty text if it has no turns at all.  Other columns are ignored.

    A turn's first fault counts: ``blank`` (no visible character), ``duplicate``
    (role and text as in an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?``
    at the end).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles cannot follow each other, ``cost`` and ``audit`` are those of the edits,
    one letter each.
    """
    is_turn = F.col("role").isNotNull() | F.col("text").isNotNull()
    role, text = (F.when(is_turn, F.coalesce(F.col(c), F.lit(" "))).alias(c) for c in ("role", "text"))
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    read = read.withColumns({"start": F.left("text", F.lit(64)), "digest": F.unhex(F.sha2("text", 256))})
    order = [F.col("turn").asc_nulls_first(), "role", "start", "digest"]

    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    short = read.select("conv_id", "turn", "role", "start", "digest", last.alias("last")).withColumn("seen", earlier)
    fault = F.when(F.col("last") == "", "blank").when(F.col("seen"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    short = short.withColumns({"initial": F.left("role", F.lit(1)), "fault": fault})
    short = short.repartition("conv_id").sortWithinPartitions("conv_id", *order, "seen").select("conv_id", "turn", "initial", "fault")
    counts = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
    plans = short.mapInArrow(lambda b: _per_conversation(b, _plan, ("audit",)), counts)

    stream = plans.withColumn("part", F.lit(0)).unionByName(read.where(is_turn).withColumn("part", F.lit(1)), allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "part", *order)
    return stream.select("conv_id", *COUNTS, "audit", "role", "text").mapInArrow(
        lambda b: _per_conversation(b, _repair, ("audit", "repaired_sha256")), f"{counts}, repaired_sha256 string")
