"""Repairing conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and empty turns
are inserted, at the least total cost.

What a conversation needs depends only on its signature: the role and fault of each turn.
Signatures are solved once each, however many conversations have them, and those that end
alike share the work for their common end: they form an automaton that is built from the
end, in which every node knows, for each state of the grammar, the least cost from there on
and the edit that begins the best way. Only turns without their text are grouped for that.
The texts move once, when the edits are applied, and stream through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.words import whole_groups
from tejido.storage import job_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays though its text breaks off.
TRUNCATED_COST = 3
FAULTS = ("blank", "duplicate", "truncated")

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_ROLES = {"u": "user", "a": "assistant"}
_AT_END = ((0, ""), (6, INSERT), (3, INSERT), (0, ""))

#: Signature characters: first letter of the role, upper case if the text breaks off; x for a turn that must go.
_GONE, _OTHER = "x", "o"
_NO_ID = -(1 << 63)

REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _follow(state: int, role: str) -> int | None:
    """The state after a turn of that role, if the grammar allows one."""
    if state == 0 and role == "s":
        return 1
    wanted, then = _NEXT[state]
    return then if role == wanted else None


def _node(sign: str, after: tuple[tuple[int, str], ...]) -> tuple[tuple[int, str], ...]:
    """Least cost and first edit, per grammar state, from a turn on; ``after`` is the node
    that follows. Of equally cheap edits the first in the alphabet wins."""
    role, extra = sign.lower(), TRUNCATED_COST if sign.isupper() else 0
    here = []
    for state in range(4):
        ways = [(COST[DELETE] + after[state][0], DELETE)]
        if sign != _GONE:
            ways.append((COST[REROLE] + extra + after[_NEXT[state][1]][0], REROLE))
            if (kept := _follow(state, role)) is not None:
                ways.append((COST[KEEP] + extra + after[kept][0], KEEP))
        here.append(min(ways))
    for _ in range(2):  # at most two turns are inserted at one place
        here = [min(here[q], (COST[INSERT] + here[_NEXT[q][1]][0], INSERT)) for q in range(4)]
    return tuple(here)


def _walk(signature: str, path: list) -> str:
    """The edits of the best repair; ``path`` holds the nodes from the end to the start."""
    edits, state, left = [], 0, len(signature)
    while edit := path[left][state][1]:
        edits.append(edit)
        if edit == KEEP:
            state = _follow(state, signature[len(signature) - left].lower())
        elif edit != DELETE:
            state = _NEXT[state][1]
        left -= edit != INSERT
    return "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that come sorted from their ends, so that every node is
    made once and only those of the current signature are held."""
    made: dict = {}
    path, before = [_AT_END], ""
    for batch in batches:
        signatures, costs, audits = batch.column(0).to_pylist(), [], []
        for signature in signatures:
            backwards, shared = signature[::-1], 0
            most = min(len(before), len(backwards))
            while shared < most and before[shared] == backwards[shared]:
                shared += 1
            del path[shared + 1 :]
            for sign in backwards[shared:]:
                # Nodes whose costs differ by a constant alone have the same edits.
                least = min(c for c, _ in path[-1])
                key = (sign, tuple(c - least for c, _ in path[-1]))
                if key not in made:
                    made[key] = _node(sign, tuple((c, "") for c in key[1]))
                path.append(tuple((c + least, e) for c, e in made[key]))
            before = backwards
            costs.append(path[-1][0][0])
            audits.append(_walk(signature, path))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signature", "cost", "audit"])


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order; null roles and texts are empty."""
    plain = turns.select(
        F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return plain.withColumns({"start": F.substring("text", 1, 64), "digest": F.unhex(F.sha2("text", 256))})


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("digest")]


def _signs(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its fault (1 to 3, 0 for none) and signature character."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    narrow = turns.select("conv", "turn", "role", "start", "digest", F.when(blank, 1).when(~whole, 3).otherwise(0).alias("fault"))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(_OTHER)
    return narrow.withColumn("fault", F.when((F.col("fault") != 1) & again, 2).otherwise(F.col("fault"))).withColumn(
        "sign", F.when(F.col("fault").isin(1, 2), _GONE).when(F.col("fault") == 3, F.upper(known)).otherwise(known)
    ).withColumn("initial", known)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order: what is wrong, and its signature."""
    for table in whole_groups(batches, "conv"):
        conv, fault = table.column("conv").to_numpy(), table.column("fault").to_numpy()
        sign, initial = ("".join(table.column(c).to_pylist()) for c in ("sign", "initial"))
        first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        stop = np.r_[first[1:], len(conv)]
        numbered = table.column("turn").is_valid().to_numpy()
        turn = table.column("turn").fill_null(0).to_numpy()
        letters = np.frombuffer(initial.encode(), np.uint8)
        pair = letters[:-1].astype(np.int64) * 256 + letters[1:]
        legal = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("su", "ua", "au")])
        inside = np.r_[False, conv[1:] == conv[:-1]]
        illegal = inside & np.r_[False, ~legal]
        new_turn = numbered & ~(inside & np.r_[False, (turn[1:] == turn[:-1]) & numbered[:-1]])
        distinct = np.add.reduceat(new_turn, first, dtype=np.int64)
        # Unnumbered turns come first, so the lowest number follows them.
        low = np.minimum(first + np.add.reduceat(~numbered, first, dtype=np.int64), len(turn) - 1)
        gaps = np.where(distinct > 0, turn[stop - 1] - turn[low] + 1 - distinct, 0)
        faults = [np.add.reduceat(fault == k, first, dtype=np.int64) for k in (1, 2, 3)]
        counts = [gaps, *faults, np.add.reduceat(illegal, first, dtype=np.int64)]
        signatures = [sign[a:b] for a, b in zip(first.tolist(), stop.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(conv[first]), *(pa.array(c) for c in counts), pa.array(signatures)], names=["conv", "gaps", *FAULTS, "illegal", "signature"])


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit`` for each distinct ``signature``."""
    ending = F.reverse("signature")
    distinct = signatures.select("signature").distinct()
    return distinct.repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(_solve, "signature string, cost long, audit string")


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` (same role and text as an earlier turn) and ``truncated`` turns, each
    counted under its first fault, ``illegal`` neighbours, the ``cost`` of the best repair and
    its edits in order as ``audit``: K keep, R give the other role, D delete, I insert. Blank
    and duplicate turns are always deleted.

    Turns without a number come first; turns of one number are ordered by role and text.
    Null roles and texts count as empty ones, and turns without a ``conv_id`` form one
    conversation.
    """
    columns = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
    signs = _signs(_prepared(turns)).repartition("conv").sortWithinPartitions("conv", *_order())
    path = job_dir(turns.sparkSession, "conversations", fresh=True)
    signs.select("conv", "turn", "fault", "sign", "initial").mapInArrow(_describe, columns).write.parquet(path)
    described = turns.sparkSession.read.schema(columns).parquet(path)
    return described.join(solve_signatures(described), "signature").select(
        F.nullif("conv", F.lit(_NO_ID)).alias("conv_id"), "gaps", *FAULTS, "illegal", "cost", "audit"
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits of each conversation, which come before its turns."""
    conv, audit, at, state, place = None, "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, place
            while at < len(audit) and audit[at] == INSERT:
                role, state = _NEXT[state]
                out.append((conv, place, _ROLES[role], ""))
                at, place = at + 1, place + 1

        for here, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            if edits is not None:
                conv, audit, at, state, place = here, edits, 0, 0, 0
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit == REROLE:
                short, state = _NEXT[state]
                role = _ROLES[short]
            elif edit == KEEP:
                state = _follow(state, role[0])
            if edit != DELETE:
                out.append((conv, place, role, text))
                place += 1
            insert()
        if out:
            yield _batch(out, REPAIRED)


def repair(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, place, role, text``.

    ``diagnosis`` is that of the same turns. The turns of a conversation come in one
    partition, together and in order. One that needs no turn has no rows.
    """
    empty = F.lit(None)
    edits = diagnosis.select(
        F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv"), F.lit(0).alias("part"), "audit", empty.cast("long").alias("turn"),
        *(empty.cast(t).alias(c) for c, t in (("role", "string"), ("text", "string"), ("start", "string"), ("digest", "binary"))),
    )
    both = edits.unionByName(_prepared(turns).withColumns({"part": F.lit(1), "audit": empty.cast("string")}))
    ordered = both.repartition("conv").sortWithinPartitions("conv", "part", *_order()).select("conv", "audit", "role", "text")
    repaired = ordered.mapInArrow(_apply, "conv_id long, place long, role string, text string")
    return repaired.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running = None, None
    for batch in batches:
        done = []
        for here, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if running is not None:
                    done.append((conv, running.hexdigest()))
                conv, running = here, hashlib.sha256()
            running.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
        if done:
            yield _batch(done, DIGESTS)
    if running is not None:
        yield _batch([(conv, running.hexdigest())], DIGESTS)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation that ``repair``
    returned. The texts are read as they come, so a long conversation is never held whole."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
