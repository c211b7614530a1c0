"""Finding and repairing damaged conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant in turns, ending with the
assistant. Each turn can be kept, given the other role, or deleted, and empty turns can be inserted.
The cheapest edits are a shortest path through a lattice of (turns read, role written last),
whose arcs are edits and have small integer costs.

The path comes from an auction algorithm. Every node has a price, never more than an arc's cost plus
the price behind it. A path grows from the start along arcs that meet their bound. Where none does, the
last node's price rises to the least bound and the path steps back. Once it reaches the end, the start's
price is the least cost, and every cheapest path runs along such tight arcs alone. Of these,
the edits that come first in ASCII order are taken.

Long conversations are cut into segments, which are solved in parallel between all roles they can
begin and end with; a last step joins one small row per segment. A conversation's audit is one value,
and that step holds about 16 bytes for each of its turns. Texts are only shuffled once, and then
streamed, so they are never held together.

NULL roles and texts count as one space, so such texts are blank. Turns without a number come first. Turns with
one number are ordered by role, then by text (its first characters, then its hash). Repeated turns are
duplicates. Rows without a ``conv_id`` are one conversation. Very long texts are hashed piece by piece
with the rest of their conversation. Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.inputs import stored
from spendwise.llm.numbering import numbered

ASCII_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What was written last: nothing, a system turn, a user turn or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Inserts that end a conversation properly after each of these.
TAILS = ("", "II", "I", "")
#: Turns that are solved together.
SEGMENT_TURNS = 64
#: Characters of a text that order turns with one number and role.
ORDER_CHARS = 32
ORDER = ["turn", "role", "opening", "h1"]

Arc = tuple[str, int, int]


def _after(state: int) -> int:
    """What an inserted or re-roled turn is, given what was written last."""
    return ASSISTANT if state == USER else USER


def _edits(code: str, state: int) -> list[Arc]:
    """(edit, cost, state behind it) of every way to deal with one turn.

    ``code`` is the role's initial, in upper case if the text is truncated, or "-" for a turn that has to go.
    """
    edits = [("D", DELETE, state)]
    if code != "-":
        extra, role = TRUNCATED * code.isupper(), code.lower()
        if role == "s" and state == NOTHING:
            edits.append(("K", extra, SYSTEM))
        elif role == "nsua"[_after(state)]:
            edits.append(("K", extra, _after(state)))
        edits.append(("R", REROLE + extra, _after(state)))
    return edits


def _lattice(codes: str, leave: dict[int, int]) -> list[list[Arc]]:
    """The arcs of every node that leads to the end; node 4 i + state is reached after i turns.

    ``leave`` has the cost of ending in each allowed state. Inserts come before a turn, never
    behind the last one, so that each way through a segment has one spelling.
    """
    n = len(codes)
    arcs: list[list[Arc]] = [[] for _ in range(4 * n + 5)]
    for state, cost in leave.items():
        arcs[4 * n + state].append(("", cost, 4 * n + 4))
    for i in reversed(range(n)):
        for state in range(4):
            arcs[4 * i + state] = [(edit, cost, 4 * (i + 1) + to) for edit, cost, to in _edits(codes[i], state)
                                   if arcs[4 * (i + 1) + to]]
        if arcs[4 * i + USER] or arcs[4 * i + ASSISTANT]:
            for state in range(4):
                arcs[4 * i + state].append(("I", INSERT, 4 * i + _after(state)))
    return arcs


def _converge(arcs: list[list[Arc]], start: int, prices: list[int]) -> None:
    """Raise ``prices`` until a path of tight arcs leads from ``start`` to the last node."""
    path = [start]
    while path[-1] != len(arcs) - 1:
        node = path[-1]
        bound, to = min((cost + prices[to], to) for _, cost, to in arcs[node])
        if prices[node] == bound:
            path.append(to)
        else:
            prices[node] = bound
            if len(path) > 1:
                path.pop()


def _first_tight_path(arcs: list[list[Arc]], start: int, prices: list[int]) -> str:
    """The edits of the tight path that is first in ASCII order. Tight arcs can also lead nowhere."""
    path, edits, closed = [start], [], set()
    while path[-1] != len(arcs) - 1:
        node = path[-1]
        ways = [(edit, to) for edit, cost, to in arcs[node]
                if prices[node] == cost + prices[to] and to not in closed]
        if ways:
            edit, to = min(ways)
            edits.append(edit)
            path.append(to)
        else:
            closed.add(path.pop())
            edits.pop()
    return "".join(edits)


@lru_cache(maxsize=100_000)
def segment_ways(codes: str, is_first: bool, is_last: bool) -> tuple[tuple[int, int, int, str], ...]:
    """(first state, last state, cost, edits) of the cheapest ways through a segment.

    The end of a last segment includes the inserts that complete the conversation; its last state is 0.
    """
    ends = [{state: INSERT * len(TAILS[state]) for state in range(4)}] if is_last else [{s: 0} for s in range(4)]
    ways = []
    for end, leave in enumerate(ends):
        arcs = _lattice(codes, leave)
        prices = [0] * len(arcs)
        for start in range(1 if is_first else 4):
            if arcs[start]:
                _converge(arcs, start, prices)
                edits, state = _first_tight_path(arcs, start, prices), start
                if is_last:
                    turns = iter(codes)
                    for edit in edits:
                        state = _after(state) if edit == "I" else next(
                            to for e, _, to in _edits(next(turns), state) if e == edit)
                    edits += TAILS[state]
                ways.append((start, end, prices[start], edits))
    return tuple(ways)


def joined_ways(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of the cheapest way through consecutive segments, the first in ASCII order."""
    price, choices = {0: 0}, []
    for ways in reversed(segments):
        best: dict[int, tuple[int, str, int]] = {}
        for start, end, cost, edits in ways:
            if end in price:
                way = (cost + price[end], edits, end)
                best[start] = min(best.get(start, way), way)
        price = {start: way[0] for start, way in best.items()}
        choices.append(best)
    state, edits = 0, []
    for best in reversed(choices):
        _, part, state = best[state]
        edits.append(part)
    return price[0], "".join(edits)


def _turns(turns: DataFrame) -> DataFrame:
    """The given turns without NULL roles and texts, with the columns that order them."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("-")).alias("conversation"),
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.substring(text, 1, ORDER_CHARS).alias("opening"), F.xxhash64(text).alias("h1"))


def _coded(turns: DataFrame) -> DataFrame:
    """Every turn in its place, with its first fault and the codes that the lattice is made from."""
    end = F.substring(F.rtrim("text", F.lit(ASCII_SPACE)), -1, 1)
    slim = _turns(turns).select(
        "conversation", "conv_id", *ORDER, F.xxhash64(F.lit(1), "text").alias("h2"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("ending"))
    placed = numbered(slim, "conversation", ORDER)
    # The least place of each text; a text that is said again and again is counted in each task first.
    same = ["conversation", "role", "h1", "h2"]
    first = placed.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(F.col("ending") == "blank", "blank").when(F.col("place") > F.col("first"), "duplicate").otherwise(
        F.col("ending"))
    return placed.join(first.drop("n"), same, "left").select(
        "conversation", "conv_id", "turn", "place", fault.alias("fault"), initial.alias("initial")).withColumn(
        "code", F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        ways = [[dict(zip(("start", "end", "cost", "edits"), way)) for way in segment_ways(codes, number == 0, last)]
                for number, codes, last in zip(rows["segment"], rows["codes"], rows["is_last"])]
        yield pa.RecordBatch.from_arrays(
            [batch["conversation"], batch["segment"], batch["initials"], pa.array(ways, WAYS)],
            ["conversation", "segment", "initials", "ways"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [joined_ways([[(w["start"], w["end"], w["cost"], w["edits"]) for w in part["ways"]]
                              for part in parts]) for parts in batch["parts"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conversation"], pa.array([cost for cost, _ in found], pa.int64()),
             pa.array([edits for _, edits in found], pa.string())], ["conversation", "cost", "audit"])


WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
SOLVED = ("conversation string, segment bigint, initials string, "
          "ways array<struct<start: int, end: int, cost: bigint, edits: string>>")


def _count(condition: Column) -> Column:
    return F.coalesce(F.sum(condition.cast("bigint")), F.lit(0))


def audited(turns: DataFrame) -> DataFrame:
    """conversation, conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``audit`` has one letter per edit: K keeps a turn, R changes its role, D deletes it, I inserts one.
    """
    coded = stored(_coded(turns), "turns")
    totals = coded.groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(_count(F.col("fault").eqNullSafe(x)).alias(x) for x in ("blank", "duplicate", "truncated")))
    segment = F.floor(F.col("place") / SEGMENT_TURNS)
    segments = (coded.groupBy("conversation", segment.alias("segment"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "initial", "code"))).alias("turns"))
                .join(totals.select("conversation", "n_turns"), "conversation")
                .select("conversation", "segment", F.array_join("turns.initial", "").alias("initials"),
                        F.array_join("turns.code", "").alias("codes"),
                        ((F.col("segment") + 1) * SEGMENT_TURNS >= F.col("n_turns")).alias("is_last")))
    parts = segments.mapInArrow(_solve, SOLVED).groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("segment", "initials", "ways"))).alias("parts"))
    # Each place where two turns may not follow each other; looking ahead counts every pair.
    illegal = F.regexp_count(F.array_join("parts.initials", ""), F.lit("(?!su|ua|au)(?=..)."))
    parts = stored(parts.withColumn("illegal", illegal.cast("bigint")), "segments")
    edits = parts.mapInArrow(_join, "conversation string, cost bigint, audit string")
    return (totals.drop("n_turns").join(parts.select("conversation", "illegal"), "conversation")
            .join(edits, "conversation"))


def _streamed(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation in order behind its audit, which stands in ``text``."""
    audit = audits.select("conversation", F.lit(True).alias("is_audit"), F.col("audit").alias("text"))
    rows = _turns(turns).drop("conv_id").withColumn("is_audit", F.lit(False))
    return (rows.unionByName(audit, allowMissingColumns=True).repartition("conversation")
            .sortWithinPartitions("conversation", F.desc("is_audit"), *ORDER)
            .select("conversation", "is_audit", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str | None, str]]:
    """(conversation, role, text) of every repaired turn, and one without role before each conversation."""
    name, edits, at, state = "", "", 0, NOTHING

    def inserts() -> Iterator[tuple[str, str, str]]:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, _after(state)
            yield name, "assistant" if state == ASSISTANT else "user", ""

    for batch in batches:
        for conversation, is_audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if is_audit:
                yield from inserts()
                name, edits, at, state = conversation, text, 0, NOTHING
                yield name, None, ""
                continue
            yield from inserts()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[0] == "s" else _after(state)
                yield name, role if edit == "K" else "assistant" if state == ASSISTANT else "user", text
    yield from inserts()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), role and text of all conversations after the cheapest repair."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, turn = [], 0, 0
        for name, role, text in _repaired(batches):
            turn = turn + 1 if role is not None else -1
            if role is not None:
                rows.append((name, turn, role, text))
                size += len(text) + 100
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    names = ["conversation", "turn", "role", "text"]
    kind = dict(turns.dtypes)["conv_id"]
    return (_streamed(turns, audited(turns))
            .mapInArrow(write, "conversation string, turn bigint, role string, text string")
            .select(F.when(F.col("conversation") != "-", F.expr("substr(conversation, 2)")).cast(kind).alias("conv_id"),
                    "turn", "role", "text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the repaired text's SHA-256 for each ``conv_id`` of ``conversations``.

    The hash is over the lines ``role:text``. Conversations without turns have no faults and no text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests, current = [], [], None
        for name, role, text in _repaired(batches):
            if role is None:
                if current:
                    digests.append(current.hexdigest())
                if len(digests) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(digests)], columns)
                    names, digests = [], []
                names.append(name)
                current, before = hashlib.sha256(), ""
            else:
                current.update(f"{before}{role}:{text}".encode())
                before = "\n"
        if current:
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([*digests, current.hexdigest()])], columns)

    columns = ["conversation", "repaired_sha256"]
    audits = stored(audited(turns), "audits")
    digests = _streamed(turns, audits).mapInArrow(digest, "conversation string, repaired_sha256 string")
    report = audits.join(digests, "conversation").withColumnRenamed("conv_id", "_id")
    wanted = conversations.select("conv_id").distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return wanted.join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
