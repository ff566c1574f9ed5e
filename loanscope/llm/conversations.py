"""Repair the turns of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns are kept, given the other role, deleted, or
inserted without text.  Turns and the roles seen so far form a lattice whose
paths are all possible repairs.  An auction finds the cheapest: every node has a
price, a path grows from a node along the cheapest way on, and where that way
costs more than the node's price, the price rises and the path steps back.  Origins
are taken from the last turn to the first, so that a path ends as soon as it meets
a node whose price is final.  At the end prices are exact distances, and an edit lies
on a cheapest repair exactly if it costs what the price falls by.

Texts are judged and ordered by Spark, over ranges of all turns, so that one long
conversation is spread over many tasks.  Only one character per turn is gathered
for a conversation's auction, as many as its result, the list of edits, has itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored
from loanscope.operators.quantiles import global_rank

DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
FAULTS = ("none", "blank", "duplicate", "truncated")
#: Turns per piece of a conversation that is split and joined again.
PIECE = 1000
#: A turn is one character: its role's initial and its fault.  A further copy of the turn before it is + (not blank) or -.
INITIALS = "sua?"
CODES = "0123456789abcdef"

# What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_SPEAKER = {_USER: "u", _ASSISTANT: "a"}


def _edits(code: str | None, said: int) -> list[tuple[str, int, int, int]]:
    """Edits open at a turn: letter, cost, turns used up, and what has been said then; in the order of their letters."""
    then = _NEXT[said]
    found = [("I", INSERT, 0, then)]
    if code is None:
        return found
    initial, fault = INITIALS[CODES.index(code) // 4], FAULTS[CODES.index(code) % 4]
    extra = UNFINISHED if fault == "truncated" else 0
    found.insert(0, ("D", DELETE, 1, said))
    if said == _START and initial == "s":
        found.append(("K", extra, 1, _SYSTEM))
    elif initial == _SPEAKER[then]:
        found.append(("K", extra, 1, then))
    return [*found, ("R", REROLE + extra, 1, then)]


_ARCS = {code: [_edits(code, said) for said in range(4)] for code in [*CODES, None]}


def prices(turns: str) -> list[list[int]]:
    """Least cost from every node (turns used up, what has been said) to a sound end, by auction."""
    # Rows of the lattice; below the last one lies the end, reached at no cost after nothing or an assistant turn.
    price = [[0] * 4 for _ in range(len(turns) + 1)]
    for row in range(len(turns), -1, -1):
        arcs = _ARCS[turns[row] if row < len(turns) else None]
        here = price[row]
        if row < len(turns):
            here[:] = [min(price[row + 1])] * 4  # no repair from here costs less
        final = [False] * 4
        for origin in range(4):
            path = [origin]
            while not final[path[-1]]:
                said = path[-1]
                ways = [(cost + price[row + used][then], used, then) for _, cost, used, then in arcs[said]]
                if row == len(turns) and said in (_START, _ASSISTANT):
                    ways.append((0, 1, said))
                least, used, then = min(ways)
                if here[said] < least:
                    here[said] = least
                    if len(path) > 1:
                        path.pop()
                elif used:
                    break
                else:
                    path.append(then)
            for said in path:
                final[said] = True
    return price


def cheapest_edits(turns: str) -> tuple[int, list[str]]:
    """Least cost, and the first in alphabetical order of the cheapest repairs.

    One string per turn: the turns inserted before it (u, a), then K for kept, D
    for deleted, or the role that it is given (U, A).  A last string holds what is inserted at the end.
    """
    price = prices(turns)
    script, row, said, before = [], 0, _START, ""
    while row < len(turns) or said in (_SYSTEM, _USER):
        for letter, cost, used, then in _ARCS[turns[row] if row < len(turns) else None][said]:
            if price[row][said] == cost + price[row + used][then]:
                break
        if used:
            script.append(before + (_SPEAKER[then].upper() if letter == "R" else letter))
            before = ""
        else:
            before += _SPEAKER[then]
        row, said = row + used, then
    return price[0][_START], [*script, before]


_remembered = lru_cache(20_000)(cheapest_edits)


def repair(codes: str) -> tuple[int, list[str]]:
    """Cost, and one string of edits for each turn of ``codes`` that is no further copy.

    Blank and repeated turns are always deleted, whatever surrounds them, so the
    auction is held without them.  Deletions come before insertions at the same place.
    """
    live = "".join(c for c in codes if c not in "+-" and FAULTS[CODES.index(c) % 4] not in ("blank", "duplicate"))
    cost, script = (_remembered if len(live) <= 40 else cheapest_edits)(live)
    rest, edits = iter(script), []
    for code in codes:
        if code in "+-":
            edits[-1] += "D"
        elif FAULTS[CODES.index(code) % 4] in ("blank", "duplicate"):
            edits.append("D")
        else:
            edits.append(next(rest))
    if edits:
        edits[-1] += next(rest)
    return cost + DELETE * (len(codes) - len(live)), edits


def summary(codes: str) -> dict[str, int]:
    """Faults by kind, and neighbouring turns whose roles don't follow each other."""
    faults = [codes.count("-"), codes.count("+"), 0]
    initials = []
    for code in codes:
        if code not in "+-":
            place = CODES.index(code)
            if place % 4:
                faults[place % 4 - 1] += 1
            initials.append(INITIALS[place // 4])
        else:
            initials.append(initials[-1])
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {"blank": faults[0], "duplicate": faults[1], "truncated": faults[2], "illegal": illegal}


@dataclass
class Repair:
    """``conversations``: one row each with its faults, cost and edits.  ``turns``: the repaired turns, ordered by ``place``."""

    conversations: DataFrame
    turns: DataFrame


def _judged(turns: DataFrame) -> DataFrame:
    """Distinct turns in order with their number of copies; ``_rank`` runs over all conversations."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    return global_rank(counted, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")])


def _codes(ranked: DataFrame) -> DataFrame:
    """Each distinct turn's character, with one more for each further copy."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    light = ranked.select("conv_id", "_rank", "copies", "role", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"),
                          (last == "").alias("blank"), last.isin(".", "!", "?").alias("ended"))
    # A turn is a duplicate unless it is the first of its conversation, role and text; ranks have no hot key to join on.
    firsts = light.groupBy("conv_id", "role", "one", "two").agg(F.min("_rank").alias("_rank")).select("_rank", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    code = F.substring(F.lit(CODES), 4 * role + fault + 1, F.lit(1))
    copies = F.repeat(F.when(F.col("blank"), "-").otherwise("+"), (F.col("copies") - 1).cast("int"))
    return light.join(firsts, "_rank", "left").select("conv_id", "_rank", F.concat(code, copies).alias("code"))


def _piece(rank: Column) -> Column:
    return F.floor(rank / PIECE)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch.column(1).to_pylist():
            codes = "".join(code for piece in pieces for code in piece["codes"])
            cost, edits = repair(codes)
            at, parts = 0, []
            for piece in pieces:
                size = len(piece["codes"])
                parts.append({"piece": piece["piece"], "first": piece["first"], "edits": edits[at:at + size]})
                at += size
            audit = "".join(edits).translate(str.maketrans("uaUA", "IIRR"))
            rows.append(summary(codes) | {"cost": cost, "audit": audit, "pieces": parts})
        table = pa.Table.from_pylist(rows, pa.schema([
            *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
            ("pieces", pa.list_(pa.struct([("piece", pa.int64()), ("first", pa.int64()), ("edits", pa.list_(pa.string()))])))]))
        yield from (pa.RecordBatch.from_arrays([batch.column(0), *part.columns], names=["conv_id", *part.schema.names])
                    for part in table.combine_chunks().to_batches())


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text); other columns are left out.

    Turns are ordered by ``turn``, nulls first, ties by role and text.  A turn is
    blank without a visible character, a duplicate if its role and text were there
    before, truncated if it doesn't end in ``.``, ``!`` or ``?``; the first that
    applies counts.  A null role or text counts as empty.  Rows without a
    ``conv_id`` form one conversation.  ``gaps`` counts the missing numbers between the smallest and the largest turn.
    """
    ranked = _judged(turns)
    pieces = (_codes(ranked).groupBy("conv_id", _piece(F.col("_rank")).alias("piece"))
              .agg(F.min("_rank").alias("first"), F.array_sort(F.collect_list(F.struct("_rank", "code"))).alias("codes"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "first", F.col("codes.code").alias("codes")))).alias("pieces")))
    kind = dict(turns.dtypes)["conv_id"]
    solved = stored(pieces.mapInArrow(_solved, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, "
                                               "audit string, pieces array<struct<piece: long, first: long, edits: array<string>>>"))
    numbered = ranked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    same = solved["conv_id"].eqNullSafe(numbered["conv_id"])
    conversations = solved.join(numbered, same).select(
        solved["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    # A piece of the ranks may hold several conversations, so its edits are found by conversation and piece.
    edits = solved.select(F.col("conv_id").alias("owner"), F.explode("pieces").alias("p")).select("owner", "p.*")
    own = ranked.join(edits, (_piece(ranked["_rank"]) == edits["piece"]) & ranked["conv_id"].eqNullSafe(edits["owner"]))
    script = F.element_at("edits", (F.col("_rank") - F.col("first") + 1).cast("int"))
    steps = own.select("conv_id", "_rank", "role", "text", F.posexplode(F.split(script, "")).alias("step", "edit")).where("edit not in ('D', '')")
    kept = F.col("edit").isin("K", "U", "A")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return Repair(conversations, steps.select("conv_id", F.struct("_rank", "step").alias("place"), role.alias("role"),
                                              F.when(kept, F.col("text")).otherwise("").alias("text"), "edit"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner, digest, done = None, None, []
    for batch in batches:
        for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conv_id != owner:
                if digest is not None:
                    done.append((owner, digest.hexdigest()))
                owner, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())],
                                         names=["conv_id", "sha256"])
        kind, done = batch.schema.field(0).type, []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over each conversation's ``role:text`` lines in the order of ``place``.

    A digest has to read its conversation in order, so one task does; it holds one batch of turns at a time.
    """
    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
            .mapInArrow(_digests, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string"))
