"""Repair of conversations: the cheapest edits that make the turns alternate between user and assistant.

A whole conversation reads system (optional), then user and assistant in turn. Hirschberg's
divide and conquer finds the edits: costs run forward to the middle turn and backward to it, the
best state to cross the middle in is fixed, and each half is solved alone. Four states (before the
first turn, after system, after user, after assistant) and the costs of one half are all it keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space between words.
BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that a user or the assistant must have, by the state before it.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
NEVER = 1 << 60
NO_FAULT, TRUNCATED, BLANK, DUPLICATE = range(4)


def fillers(state: int) -> Iterator[tuple[int, int, str]]:
    """States that inserted turns lead to: state, cost, edits. Three in a row never pay."""
    for count in range(3):
        yield state, count * INSERT, "I" * count
        state = NEXT[state]


@lru_cache(maxsize=None)
def steps(turn: int) -> tuple[tuple[int, int, int, str], ...]:
    """Every way over one turn, insertions before it included: state before, state after, cost, edits.

    `turn` is 4 * (0 for another role, 1 system, 2 user, 3 assistant) + fault. Of several ways
    between the same states the cheapest stays, at equal cost the least in ASCII order.
    """
    role, fault = divmod(turn, 4)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        for state, cost, edits in fillers(before):
            ways = [(state, DELETE, "D")]
            if fault in (NO_FAULT, TRUNCATED):
                extra = UNFINISHED if fault == TRUNCATED else 0
                ways.append((NEXT[state], REROLE + extra, "R"))
                if role and (role == NEXT[state] or (role == SYSTEM and state == START)):
                    ways.append((role, extra, "K"))
            for after, more, edit in ways:
                way = cost + more, edits + edit
                best[before, after] = min(best.get((before, after), way), way)
    return tuple((before, after, cost, edits) for (before, after), (cost, edits) in best.items())


def forward(turns: bytes, start: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state after all turns, and the order of the edits that do so.

    Edits up to a turn end with that turn's own edit, so none is the beginning of another: their
    order stays whatever follows.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for turn in turns:
        found: list = [(NEVER, 9, "")] * 4
        for before, after, cost, edits in steps(turn):
            if costs[before] < NEVER:
                found[after] = min(found[after], (costs[before] + cost, ranks[before], edits))
        order = sorted(way[1:] for way in found)
        costs, ranks = [way[0] for way in found], [order.index(way[1:]) for way in found]
    return costs, ranks


def backward(turns: bytes, end: int) -> list[int]:
    """Least cost of getting from each state before the turns to the state `end` after them."""
    costs = [NEVER] * 4
    costs[end] = 0
    for turn in reversed(turns):
        found = [NEVER] * 4
        for before, after, cost, _ in steps(turn):
            found[before] = min(found[before], costs[after] + cost)
        costs = found
    return costs


def between(turns: bytes, start: int, end: int) -> str:
    """The cheapest edits from one state to another, the least in ASCII order of several."""
    if len(turns) < 2:
        return next((edits for turn in turns for before, after, _, edits in steps(turn) if (before, after) == (start, end)), "")
    half = len(turns) // 2
    (costs, ranks), rest = forward(turns[:half], start), backward(turns[half:], end)
    cross = min(range(4), key=lambda state: (costs[state] + rest[state], ranks[state]))
    return between(turns[:half], start, cross) + between(turns[half:], cross, end)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that repair a conversation."""
    costs, ranks = forward(turns, START)
    closing = [min((cost, edits) for end, cost, edits in fillers(state) if end in ENDS) for state in range(4)]
    last = min(range(4), key=lambda state: (costs[state] + closing[state][0], ranks[state]))
    return costs[last] + closing[last][0], between(turns, START, last) + closing[last][1]


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one task each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def runs(ids: pa.Array) -> list[int]:
    """Where in a sorted column another value begins, and its end."""
    coded = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(np.diff(coded)) + 1).tolist(), len(ids)]


def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation with its faults and edits, from its turns in order without their texts."""
    solve = lru_cache(maxsize=50_000)(cheapest_edits)

    def report(parts: list[pa.RecordBatch]) -> dict:
        turn, role, fault, said = (pa.concat_arrays([p[c] for p in parts]) for c in ("turn", "role_no", "fault", "said"))
        faults = fault.to_numpy().copy()
        first = np.unique(np.array(said.to_pylist(), "S16"), return_index=True)[1]
        again = np.ones(len(faults), bool)
        again[first] = False
        faults[again & (faults != BLANK)] = DUPLICATE
        roles = role.to_numpy()
        legal = np.isin(roles[:-1] * 4 + roles[1:], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        numbers = np.unique(turn.drop_null().to_numpy())
        turns = (roles * 4 + faults).astype(np.uint8).tobytes()
        cost, audit = (solve if len(turns) <= 64 else cheapest_edits)(turns)
        counts = np.bincount(faults, minlength=4)
        return {
            "conv_id": parts[0]["conv_id"][0],
            "gaps": int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0,
            "blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[TRUNCATED],
            "illegal": int((~legal).sum()), "cost": cost, "audit": audit,
        }

    def table(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
        types = {"conv_id": id_type, "audit": pa.string()}
        return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], types.get(c, pa.int64())) for c in rows[0]})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        done = []
        cuts = runs(batch["conv_id"]) if batch.num_rows else [0]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            if held and held[0]["conv_id"][0] != part["conv_id"][0]:
                done.append(report(held))
                held = []
            held.append(part)
        if done:
            yield table(done, batch["conv_id"].type)
    if held:
        yield table([report(held)], held[0]["conv_id"].type)


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation; its edits come first, then its turns in order."""
    names = {USER: b"user:", ASSISTANT: b"assistant:"}
    conv, audit, at, state, digest, lines = None, None, 0, START, None, 0

    def put(line: bytes) -> None:
        nonlocal lines
        digest.update(b"\n" + line if lines else line)
        lines += 1

    def insertions() -> None:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            state = NEXT[state]
            put(names[state])
            at += 1

    for batch in batches:
        ids, hashes = [], []
        for own, edits, role, text in zip(batch["conv_id"], *(batch[c].to_pylist() for c in ("audit", "role", "text"))):
            if edits is not None:
                if audit is not None:
                    insertions()
                    ids.append(conv)
                    hashes.append(digest.hexdigest())
                conv, audit, at, state, digest, lines = own, edits, 0, START, hashlib.sha256(), 0
                continue
            insertions()
            edit = audit[at]
            at += 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
                put((role.encode() + b":" if edit == "K" else names[state]) + text.encode())
        if ids:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, batch["conv_id"].type), "repaired_sha256": hashes})
        id_type = batch["conv_id"].type
    if audit is not None:
        insertions()
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], id_type), "repaired_sha256": [digest.hexdigest()]})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in `turns` (conv_id, turn, role, text).

    The first of these faults counts for a turn: blank (no text), duplicate (role and text seen
    earlier in the conversation), truncated (no full stop, exclamation or question mark at the
    end). A blank or duplicate turn must be deleted; a truncated one that stays costs 3 more. A
    turn may be kept, given the role user or assistant (3) or deleted (4), and an empty turn of
    user or assistant may be inserted anywhere (3), until the roles read system (optional), then
    user and assistant in turn, or nothing is left.

    Returns conv_id, gaps (turn numbers missing between the first and last), blank, duplicate,
    truncated, illegal (neighbouring turns whose roles must not follow each other), cost, audit
    (the initials of the edits in order; of several cheapest ones the first in ASCII order) and
    repaired_sha256 (of the repaired `role:text` lines). Roles are told apart by their first letter.

    Turns go by number, null first; those with the same number by role, then text. A null role or
    text is read as one space; turns with a null conv_id form one conversation. Other columns are
    ignored. An empty table gives no rows.

    The edits of a conversation are one value of the result, so one task finds them; it holds some
    20 bytes a turn and no texts. Texts pass by once more, after the edits, for the checksum.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    text = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), NO_FAULT).otherwise(TRUNCATED)
    role_no = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role_no = F.when(F.col("role") == "", 0).otherwise(role_no)
    said = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    ordered = in_order(turns).select("conv_id", "turn", role_no.cast("int").alias("role_no"), fault.cast("int").alias("fault"), said.alias("said"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = ordered.mapInArrow(diagnose, f"conv_id {id_type}, {counts}, audit string").checkpoint()
    heads = found.selectExpr("conv_id", "null as turn", "'' as role", "'' as text", "audit")
    lines = in_order(heads.unionByName(turns.withColumn("audit", F.lit(None).cast("string"))).withColumn("line", F.col("audit").isNull()), "line")
    hashed = lines.select("conv_id", "audit", "role", "text").mapInArrow(checksums, f"conv_id {id_type}, repaired_sha256 string")
    return found.join(hashed.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
