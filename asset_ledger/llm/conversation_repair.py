"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns that are blank or repeat an earlier
one have to go.  Edits, by their letter, and their cost:

* ``K`` keep a turn: 0;
* ``R`` give a turn the role of user or assistant: 3;
* ``D`` delete a turn: 4;
* ``I`` insert an empty turn of the user or the assistant: 3.

A turn that ends without a full stop, question mark or exclamation mark costs 3 more unless
it is deleted.  Of equally cheap repairs, the one whose letters come first in the alphabet
is taken.

The cheapest edits are a shortest path over a lattice of (turns done, what may come next),
found with the auction algorithm: nodes have prices, a path grows along arcs that its last
node can afford, and where there is none, that node's price rises and the path shrinks.
Once all prices have settled, exactly the arcs of shortest paths are tight.

Rows are taken by turn, nulls first, then by role and by a digest of the text.  Null roles and texts count as
one blank.  Conversations are told apart by ``conv_id``; rows without one form a
conversation of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
# Turns up to which the edits of a pattern of roles and faults are kept for the next conversation like it.
REMEMBERED = 64

# What the turns so far allow next: state -> role's initial -> next state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
        AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
SOUND_ENDS = (START, AFTER_ASSISTANT)


def _arcs(turns: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next node) of every edit possible at a node, by the edits' letters.

    ``turns`` has a letter for each turn: its role's initial, a capital if the turn is
    truncated, or ``-`` if it must go.  Node ``4 * i + state`` has ``i`` turns done.
    """
    done, state = divmod(node, 4)
    (role, after), = [(r, q) for r, q in NEXT[state].items() if r in ROLES]
    insert = (INSERT, COSTS[INSERT], 4 * done + after)
    if done == len(turns):
        return [insert]
    turn, then = turns[done], 4 * done + 4
    arcs = [(DELETE, COSTS[DELETE], then + state), insert]
    if turn != "-":
        extra = TRUNCATED_COST if turn.isupper() else 0
        if turn.lower() in NEXT[state]:
            arcs.append((KEEP, extra, then + NEXT[state][turn.lower()]))
        arcs.append((REROLE, COSTS[REROLE] + extra, then + after))
    return arcs


def _prices(turns: str) -> array:
    """Cost of the cheapest repair from every node on."""
    prices = array("l", bytes(array("l").itemsize * 4 * (len(turns) + 1)))
    settled = bytearray(len(prices))
    for state in SOUND_ENDS:
        settled[4 * len(turns) + state] = 1
    # From the last turn back, so that a path soon meets a node with a settled price.
    for origin in reversed(range(len(prices))):
        if origin % 4 == 3 and origin < 4 * len(turns):
            # No edit earns anything, so no price here is below the least one after the turn.
            prices[origin - 3:origin + 1] = array("l", [min(prices[origin + 1:origin + 5])] * 4)
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            offer, best = min((cost + prices[to], to) for _, cost, to in _arcs(turns, node))
            if prices[node] < offer:
                prices[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            settled[node] = 1
    return prices


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> str:
    """The letters of the cheapest edits, in order; the first in the alphabet among equals."""
    prices, node, edits = _prices(turns), START, []
    ends = [4 * len(turns) + state for state in SOUND_ENDS]
    while node not in ends:
        edit, _, node = next(arc for arc in _arcs(turns, node) if prices[node] == arc[1] + prices[arc[2]])
        edits.append(edit)
    return "".join(edits)


def repairs(turns: str) -> Iterator[tuple[int | None, str, str | None]]:
    """The cheapest edits: number of the turn (none if inserted), edit, and the role it gives, if any."""
    state, done = START, 0
    for edit in cheapest_edits(turns) if len(turns) <= REMEMBERED else cheapest_edits.__wrapped__(turns):
        (role, after), = [(r, q) for r, q in NEXT[state].items() if r in ROLES]
        gives = edit in (REROLE, INSERT)
        yield None if edit == INSERT else done, edit, ROLES[role] if gives else None
        state = after if gives else state if edit == DELETE else NEXT[state][turns[done].lower()]
        done += edit != INSERT


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conv_id, its rows) from batches sorted by their first column, conv_id."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, key=itemgetter(0))


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)


def _sorted(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order of ``place``.

    Columns: ``conv_id``, ``place``, ``edit``, ``fault`` (blank, duplicate, truncated or null),
    ``turn`` and ``old_role`` (null for inserted turns), ``role`` and ``text`` (null for deleted
    ones).  The rows with a role are the repaired conversation.
    """
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]) \
        .withColumn("sha", F.sha2("text", 256))
    same = Window.partitionBy("conv_id", "role", "sha").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "sha")
    fault = F.when(~F.col("visible"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended"), "truncated")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    # Texts stay behind: only their digests are sorted by conversation.
    numbered = store(turns.select(
        "conv_id", "turn", F.col("role").alias("old_role"), "role", "sha", F.col("text").rlike(VISIBLE).alias("visible"),
        F.col("text").rlike(ENDED).alias("ended")).repartition("conv_id").withColumn(
        "copy", F.row_number().over(same)).withColumn("fault", fault).select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("nth"), "turn", "old_role", "sha", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter))
        .otherwise(letter).alias("letter")), "conversation-turns")

    key = numbered.schema["conv_id"]
    kind = to_arrow_type(key.dataType)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *edit) for conv_id, own in _by_conversation(batches)
                for place, edit in enumerate(repairs("".join(letter for *_, letter in own))))
        return _in_batches(rows, ["conv_id", "place", "nth", "edit", "new_role"],
                           [kind, pa.int64(), pa.int64(), pa.string(), pa.string()])

    edits = map_arrow(_sorted(numbered.select("conv_id", "nth", "letter"), "nth"), plan,
                      T.StructType([key]).add("place", "long").add("nth", "long").add("edit", "string")
                      .add("new_role", "string"))
    known = edits.join(numbered, edits["conv_id"].eqNullSafe(numbered["conv_id"]) & (edits["nth"] == numbered["nth"]),
                       "left").select(edits["conv_id"], "place", "edit", "fault", "turn", "old_role", "sha", F.when(
                           F.col("edit") != DELETE, F.coalesce("new_role", "old_role")).alias("role"))
    # A kept turn is the first of its text and role, so each finds one text.
    texts = turns.groupBy("conv_id", "turn", "role", "sha").agg(F.any_value("text").alias("text"))
    found = (known["conv_id"].eqNullSafe(texts["conv_id"]) & known["turn"].eqNullSafe(texts["turn"])
             & (known["old_role"] == texts["role"]) & (known["sha"] == texts["sha"]) & (known["edit"] != DELETE))
    return known.join(texts, found, "left").select(
        known["conv_id"], "place", "edit", "fault", known["turn"], "old_role", known["role"],
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"))


def describe_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    ``gaps`` (turn numbers missing between the first and the last), the turns that are
    ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), the ``cost`` and the letters (``audit``) of the edits, and the SHA-256
    of the repaired ``role:text`` lines.
    """
    key = edits.schema["conv_id"]
    kind = to_arrow_type(key.dataType)

    def describe(conv_id, rows: Iterator[tuple]) -> tuple:
        digest, letters = sha256(), []
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        distinct = illegal = cost = 0
        first = last = before = None
        sound = False  # whether a repaired turn was written
        for _, _, edit, fault, turn, old_role, role, text in rows:
            letters.append(edit)
            cost += COSTS[edit]
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if edit != DELETE:
                digest.update(f"{'\n' * sound}{role}:{text}".encode())
                sound = True
        gaps = last - first + 1 - distinct if distinct else 0
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((describe(*own) for own in _by_conversation(batches)), names, types)

    schema = T.StructType([key])
    for name in names[1:-2]:
        schema = schema.add(name, "long")
    return map_arrow(_sorted(edits, "place"), work, schema.add("audit", "string").add("repaired_sha256", "string"))
