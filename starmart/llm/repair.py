"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A well-formed conversation may start with a system turn; then user and assistant take turns, and
the assistant has the last word. The cheapest edits that lead there are found by divide and
conquer: from the start of the conversation to its middle, and from its end back to the middle,
only the least cost of each of four states is kept (nothing said yet, or the last speaker). The
state in which both meet at the least total cost splits the task into two halves of the same
kind. So the edits of a conversation of any length take no more room than its turns do, one
character each.

Of equally cheap repairs the one whose edits come first in the alphabet is taken. The forward
costs therefore carry the order of the edits that lead to each state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
#: Blank or repeated turns, which have to go.
GONE = "-"
#: The next state by the speaker's initial. States: nothing said, system, user, assistant.
SAID = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: Edits that end a conversation well.
ENDS = ["", INSERT * 2, INSERT, ""]
#: Turns whose codes are joined before those of the whole conversation.
STRETCH = 4096

EDITS = "array<struct<edit:string,turn:long,role:string>>"


def _next_speaker(state: int) -> str:
    return "a" if state == 2 else "u"


def _steps(code: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn, the states after it with the least cost and the edits.

    A code is the initial of the turn's role, upper case if its text is cut off.
    """
    steps = []
    for before in range(len(SAID)):
        after: dict[int, tuple[int, str]] = {}
        state = before
        for inserts in range(3):  # more would only repeat a state
            ways = [(COSTS[DELETE], DELETE, state)]
            if code != GONE:
                extra = CUT_OFF if code.isupper() else 0
                ways.append((COSTS[REROLE] + extra, REROLE, SAID[state][_next_speaker(state)]))
                if code.lower() in SAID[state]:
                    ways.append((COSTS[KEEP] + extra, KEEP, SAID[state][code.lower()]))
            for cost, edit, then in ways:
                way = (cost + inserts * COSTS[INSERT], INSERT * inserts + edit)
                after[then] = min(way, after.get(then, way))
            state = SAID[state][_next_speaker(state)]
        steps.append(after)
    return steps


STEPS = {code: _steps(code) for code in (GONE, *"suaoSUAO")}


def _forward(codes: str, start: int) -> dict[int, tuple[int, int]]:
    """Least cost of each state after the turns, with the alphabetical order of the edits that lead there."""
    ways = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for before, (cost, order) in ways.items():
            for then, (more, edits) in STEPS[code][before].items():
                way = (cost + more, order, edits)
                if then not in best or way < best[then]:
                    best[then] = way
        orders = sorted(way[1:] for way in best.values())
        ways = {state: (way[0], orders.index(way[1:])) for state, way in best.items()}
    return ways


def _backward(codes: str, ends: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before the turns to the end."""
    for code in reversed(codes):
        ends = {
            before: min(cost + ends[then] for then, (cost, _) in after.items() if then in ends)
            for before, after in enumerate(STEPS[code])
            if any(then in ends for then in after)
        }
    return ends


def _edits(codes: str, start: int, ends: dict[int, int]) -> tuple[str, int]:
    """The cheapest edits of the turns from a state to one of ``ends``, and the state they end in."""
    if len(codes) < 2:
        ways = [(cost + ends[then], edits, then) for then, (cost, edits) in STEPS[codes][start].items() if then in ends]
        return min(ways)[1:]
    half = len(codes) // 2
    ahead, after = _forward(codes[:half], start), _backward(codes[half:], ends)
    meeting = min((ahead[s][0] + after[s], ahead[s][1], s) for s in ahead if s in after)[2]
    first, _ = _edits(codes[:half], start, {meeting: 0})
    second, last = _edits(codes[half:], meeting, ends)
    return first + second, last


def cheapest_edits(codes: str) -> str:
    """One letter for each edit: Keep, Rerole, Delete a turn, or Insert one before it or at the end."""
    if not codes:
        return ""
    found, last = _edits(codes, 0, {state: len(edits) * COSTS[INSERT] for state, edits in enumerate(ENDS)})
    return found + ENDS[last]


def explained(codes: str) -> tuple[int, str, list[dict]]:
    """The cost, the audit, and each edit with the turn (from 1) it is made on and the role it gives."""
    audit, cost, edits, turn, state = cheapest_edits(codes), 0, [], 0, 0
    for edit in audit:
        cost += COSTS[edit]
        role = None
        if edit != INSERT:
            turn += 1
            cost += CUT_OFF if edit != DELETE and codes[turn - 1].isupper() else 0
        if edit in (INSERT, REROLE):
            role = {"u": "user", "a": "assistant"}[_next_speaker(state)]
        if edit != DELETE:
            state = SAID[state][codes[turn - 1].lower() if edit == KEEP else _next_speaker(state)]
        edits.append({"edit": edit, "turn": None if edit == INSERT else turn, "role": role})
    return cost, audit, edits


def marked_turns(rows: DataFrame) -> DataFrame:
    """``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with ``at``, their place in the conversation, and their faults.

    A turn is ``blank``, else a ``duplicate`` of an earlier one, else ``truncated`` if no end of a
    sentence closes it. ``illegal`` turns have a speaker who cannot follow the one before. Turns
    without a number come first; equal numbers are put in order by role and text. NULL roles and
    texts count as empty.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(*order)
    initial = F.substring("role", 1, 1)
    said = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    before = F.lag(initial).over(talk)
    faulty = said.select(
        "*",
        F.row_number().over(talk).cast("long").alias("at"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(talk))).alias("new_turn"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (F.row_number().over(same) > 1).alias("again"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    duplicate = ~F.col("blank") & F.col("again")
    truncated = ~F.col("blank") & ~F.col("again") & F.col("open")
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("blank") | duplicate, GONE).when(truncated, F.upper(speaker)).otherwise(speaker)
    return faulty.withColumns({"duplicate": duplicate, "truncated": truncated, "code": code}).drop("again", "open")


def _joined(column: str, order: str):
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, column))), lambda x: x[column]), "")


def audits(marked: DataFrame) -> DataFrame:
    """One row for each conversation: its faults counted, ``cost``, ``audit`` and ``edits`` of its repair.

    ``gaps`` counts the numbers that are missing between the first turn and the last.
    """
    kinds = ["blank", "duplicate", "truncated", "illegal"]
    # joined in stretches first, so that a long conversation takes little more than a byte for each turn
    stretches = marked.groupBy("conv_id", F.floor(F.col("at") / STRETCH).alias("stretch")).agg(
        _joined("code", "at").alias("code"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        *[F.count_if(k).alias(k) for k in ("new_turn", *kinds)],
    )
    whole = stretches.groupBy("conv_id").agg(
        _joined("code", "stretch").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(k).alias(k) for k in kinds],
    )

    @F.arrow_udf(f"struct<cost:long,audit:string,edits:{EDITS}>")
    def repair(codes: pa.Array) -> pa.Array:
        found = [dict(zip(("cost", "audit", "edits"), explained(c.as_py()))) for c in codes]
        edit = pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string())])
        return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))]))

    return whole.withColumn("repair", repair("codes")).select("conv_id", "gaps", *kinds, "repair.*")


def repaired_turns(marked: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``at``, ``role``, ``text``. Inserted turns are empty."""
    edits = audited.select("conv_id", F.posexplode("edits").alias("at", "edit")).filter(F.col("edit.edit") != DELETE)
    # by conversation and place, so that the turns of a long conversation are spread
    said = marked.select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"), F.col("role").alias("_role"), "text")
    joined = edits.join(said, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("edit.turn") == F.col("_at")), "left")
    return joined.select(
        "conv_id", "at", F.coalesce("edit.role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``; a task reads the turns in order and keeps none."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            ids, found = [], []
            for conv, line in zip(batch["conv_id"], batch["line"]):
                line = line.as_py().encode()
                if sha is not None and conv.as_py() == current:
                    sha.update(b"\n" + line)
                    continue
                if sha is not None:
                    ids.append(current)
                    found.append(sha.hexdigest())
                current, sha = conv.as_py(), hashlib.sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names)
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([sha.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    lines = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "at", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "line")
    return ordered.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and edits of each conversation, with a digest of the repaired one.

    ``conversations`` may name (``conv_id``) those to report on, with or without turns. One without
    turns has no faults and an empty repair. Turns without a ``conv_id`` are one conversation.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    marked = marked_turns(rows).checkpoint()
    audited = audits(marked).checkpoint()
    named = (rows if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    told = named
    for found in (audited.drop("edits"), digests(repaired_turns(marked, audited))):
        found = found.withColumnRenamed("conv_id", "_conv")
        told = told.join(found, told["conv_id"].eqNullSafe(found["_conv"]), "left").drop("_conv")
    return told.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(c, F.lit(empty)).alias(c) for c, empty in nothing.items()],
    )
