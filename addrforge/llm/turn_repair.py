"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A good conversation is empty, or one system turn at most and then pairs of a user and an assistant
turn. Keeping a turn is free; giving it another role, deleting it and inserting an empty turn have
costs. The cheapest repair is found by parsing: a span of turns has one cell for each pair of places
in the grammar between which it can lead, with the least cost and, among equal costs, the first list
of edits. Cells of neighbouring spans are joined, bottom-up by span length. The grammar is in Chomsky
normal form, with a symbol for each pair of places (``from-to`` is ``from-via`` and ``via-to``), so
every split of a span gives the same cell; one is enough, and long conversations take hardly more
time for each turn than short ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrforge.llm.storage import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted turn that breaks off adds.
TRUNCATED_COST = 1
#: Places in the grammar: at the start, and after a system, user and assistant turn. A conversation may
#: end at the start (empty) and after an assistant.
START, ENDS = 0, (0, 3)
STEPS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}
#: Roles that a turn may be given.
ROLES = {"u": "user", "a": "assistant"}
#: White space, as the tests of texts see it.
BLANKS = " \t\n\x0b\x0c\r"
#: Conversations of up to this many turns are remembered: most are short and alike.
SHORT, REMEMBERED = 24, 100_000

#: Least cost and first edits for each pair of places that a span leads between.
Cell = dict[tuple[int, int], tuple[int, str]]


def _best(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for between, way in found:
        if between not in cell or way < cell[between]:
            cell[between] = way
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Of two ways with equal cost over the same turns, neither
    list of edits starts with the other, so the first one stays first whatever follows."""
    return _best(((a, d), (x + y, e + f)) for (a, b), (x, e) in left.items() for (c, d), (y, f) in right.items() if b == c)


def _closure() -> Cell:
    """Any number of inserted turns, none included."""
    one = {(at, to): (COSTS[INSERT], INSERT) for (role, at), to in STEPS.items() if role in ROLES}
    cell: Cell = {(at, at): (0, "") for at in range(4)}
    while True:
        more = _best([*cell.items(), *joined(cell, one).items()])
        if more == cell:
            return cell
        cell = more


INSERTIONS = _closure()


@lru_cache(maxsize=None)
def cell_of_turn(role: str, fault: str) -> Cell:
    """One turn by the initial of its role (others: ``?``) and its fault, and what is inserted after it."""
    ways = [((at, at), (COSTS[DELETE], DELETE)) for at in range(4)]
    if fault not in "bd":
        more = TRUNCATED_COST * (fault == "t")
        ways += [((at, to), (COSTS[KEEP] + more, KEEP)) for (own, at), to in STEPS.items() if own == role]
        ways += [((at, to), (COSTS[REROLE] + more, REROLE)) for (new, at), to in STEPS.items() if new in ROLES]
    return joined(_best(ways), INSERTIONS)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits for turns given as two characters each: the role's initial and the fault."""
    cells = [cell_of_turn(*turns[i:i + 2]) for i in range(0, len(turns), 2)]
    while len(cells) > 1:  # spans twice as long
        cells = [reduce(joined, cells[i:i + 2]) for i in range(0, len(cells), 2)]
    whole = reduce(joined, cells, INSERTIONS)
    return min(whole[START, end] for end in ENDS if (START, end) in whole)


@lru_cache(maxsize=REMEMBERED)
def _remembered(turns: str) -> tuple[int, str]:
    return cheapest_repair(turns)


def _marked(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"))


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Conversations whole and in order: by turn (nulls first), role and a digest of role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _by_conversation(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for part in parts:
        yield from zip(*(column.to_pylist() for column in part.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns``: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), ``blank``, ``duplicate`` (role and text came
    before), ``truncated`` (the text does not end with ``.``, ``!`` or ``?``), each counting turns by
    their first fault, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (one letter for each edit).

    Null texts and roles are empty; turns without number come first; rows without ``conv_id`` are one
    conversation; repeated rows are duplicates; other columns are not read. Only marks of the texts are
    shuffled, and a conversation passes through its task turn by turn, however long it is; what is held
    are two characters for each turn."""
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn")))
    narrow = _marked(turns).select("conv_id", "turn", "role", "digest", ending.alias("ending")).repartition("conv_id")
    fault = (F.when(F.col("ending") == "", "b").when(copy > 1, "d").when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-"))
    rows = narrow.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest", F.col("fault") == "d")
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string())])

    def audits(parts):
        def result():
            marks = "".join(seen)
            faults = marks[1::2]
            roles = marks[::2]
            illegal = len(roles) - 1 - sum(roles.count(pair) for pair in ("su", "ua", "au"))
            gaps = last - first + 1 - numbers if numbers else 0
            return (conversation, gaps, *map(faults.count, "bdt"), illegal,
                    *(_remembered if len(roles) <= SHORT else cheapest_repair)(marks))

        def rows():
            nonlocal conversation, seen, first, last, numbers
            for conv_id, turn, role, fault in _by_conversation(parts):
                if seen and conv_id != conversation:
                    yield result()
                    seen, numbers = [], 0
                conversation = conv_id
                seen.append((role[:1] if role[:1] in ("s", "u", "a") else "?") + fault)
                if turn is not None:
                    if not numbers:
                        first, last, numbers = turn, turn, 1
                    elif turn != last:
                        last, numbers = turn, numbers + 1
            if seen:
                yield result()

        conversation, seen, first, last, numbers = None, [], 0, 0, 0
        yield from _batches(rows(), schema)

    return rows.select("conv_id", "turn", "role", "fault").mapInArrow(
        audits, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def apply_repairs(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit``,
    by the edits that ``audit_conversations`` gave for the same ``turns``. Rows of a conversation stand
    together and in order. Texts are shuffled once and pass through turn by turn."""
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                          F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("body"))
    rows = _in_order(heads.unionByName(_marked(turns).withColumn("body", F.lit(1))), F.col("body"))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repaired(parts):
        def rows():
            edits, at, position, before = "", 0, 0, ""

            def next_role():
                return "a" if before == "u" else "u"

            for conv_id, role, text, body in _by_conversation(parts):
                if not body:
                    edits, at, position, before = text, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        if edit == REROLE:
                            role = ROLES[next_role()]
                        before = role[:1]
                        yield conv_id, position, role, text, edit
                        position += 1
                while at < len(edits) and edits[at] == INSERT:
                    before, at = next_role(), at + 1
                    yield conv_id, position, ROLES[before], "", INSERT
                    position += 1

        yield from _batches(rows(), schema)

    return rows.select("conv_id", "role", "text", "body").mapInArrow(
        repaired, "conv_id long, position long, role string, text string, edit string")


def _digests(parts):
    """A checksum of each conversation's lines, for rows that stand together and in order."""
    def rows():
        conversation = state = None
        for conv_id, position, role, text in _by_conversation(parts):
            if position == 0:
                if state:
                    yield conversation, state.hexdigest()
                conversation, state = conv_id, sha256()
            state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if state:
            yield conversation, state.hexdigest()

    yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame) -> DataFrame:
    """What ``audit_conversations`` tells, and ``repaired_sha256``: the SHA-256 of each repaired
    conversation as lines of ``role:text``."""
    audits = saved(audit_conversations(turns), "audits")
    digests = apply_repairs(turns, audits).select("conv_id", "position", "role", "text").mapInArrow(
        _digests, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "repaired")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
