"""Repair the turn order of chat transcripts with the fewest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. :func:`plan_repairs` finds, for
every conversation, the cheapest edits that give this shape, and
:func:`apply_repairs` carries them out.

A conversation is a lattice: a node is a number of turns read and the role kept
last, an arc is an edit with a small whole cost. The cheapest way to the end is
found by the auction algorithm: every node has a price, a lower bound of its
distance to the end. A path grows from the start to the best next node while the
prices are tight; at a node whose price is too low, the price rises and the path
steps back. At the end all shortest ways run over tight arcs only, and of these the
alphabetically least one is traced.

Prices rise in small steps, so the work grows with the square of the turns. Long
conversations are therefore priced in blocks from the last one to the first.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1          # for each truncated turn that stays
BLOCK = 32                  # turns priced together
OUTPUT_ROWS = 2000

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = range(4)   # the role kept last; for a turn, 0 stands for any other role
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

PLAN = [T.StructField(n, T.LongType())
        for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [T.StructField("audit", T.StringType())]


def _arcs(marks: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next node) from a node, which is 4 x turns read + role kept last."""
    read, last = divmod(node, 4)
    wanted = NEXT[last]
    if read == len(marks):
        if last in (NOTHING, ASSISTANT):
            yield "", 0, 4 * read + 4
    else:
        fault, role = divmod(marks[read], 4)
        yield DELETE, COSTS[DELETE], node + 4
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if role == wanted or (role == SYSTEM and last == NOTHING):
                yield KEEP, COSTS[KEEP] + extra, 4 * read + 4 + role
            if role != wanted:
                yield REROLE, COSTS[REROLE] + extra, 4 * read + 4 + wanted
    yield INSERT, COSTS[INSERT], 4 * read + wanted


def _auction(marks: bytes, prices: array, origin: int, settled: int) -> None:
    """Raise prices until the shortest path from ``origin`` reaches a node from ``settled`` on."""
    arcs: dict[int, list] = {}
    path = [origin]
    while (node := path[-1]) < settled:
        if node not in arcs:
            arcs[node] = [(cost, to) for _, cost, to in _arcs(marks, node)]
        price, to = min((cost + prices[to], to) for cost, to in arcs[node])
        if prices[node] < price:
            prices[node] = price
            if len(path) > 1:
                path.pop()
        else:
            path.append(to)


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equal ones, the alphabetically least.

    ``marks`` has one byte for each turn: 4 x fault + role.
    """
    end = 4 * len(marks) + 4
    prices = array("q", bytes(8 * (end + 1)))
    settled = end
    for low in range(len(marks) // BLOCK * BLOCK, -1, -BLOCK):
        known = min(prices[settled:settled + 4] if settled < end else [0])
        for node in range(4 * low, settled):
            prices[node] = known
        for origin in range(4 * low, 4 * low + 4) if low else [0]:
            _auction(marks, prices, origin, settled)
        settled = 4 * low

    # Tight arcs can lead to nodes whose price never became exact, so walk back from the end first.
    reaches = bytearray(end + 1)
    reaches[end] = 1
    for low in range(end - 4, -1, -4):
        for node in (low + ASSISTANT, low + USER, low + ASSISTANT, low + SYSTEM, low + NOTHING):
            reaches[node] = any(reaches[to] and prices[node] == cost + prices[to] for _, cost, to in _arcs(marks, node))
    node, edits = 0, []
    while node != end:
        edit, _, node = min(arc for arc in _arcs(marks, node) if reaches[arc[2]] and prices[node] == arc[1] + prices[arc[2]])
        edits.append(edit)
    return prices[0], "".join(edits)


@lru_cache(maxsize=50_000)
def _short_edits(marks: bytes) -> tuple[int, str]:
    """Most short conversations share few patterns."""
    return cheapest_edits(marks)


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its rows by ``first`` and then by turn."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _plans(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type)] + [(f.name, pa.string() if f.name == "audit" else pa.int64()) for f in PLAN])

    def plan(conv_id, marks: bytearray, turns: list[int]) -> tuple:
        cost, audit = (_short_edits if len(marks) <= BLOCK else cheapest_edits)(bytes(marks))
        faults = [sum(marks.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        roles = marks.translate(bytes(i % 4 for i in range(256)))
        illegal = len(roles) - 1 - sum(roles.count(bytes(p)) for p in LEGAL_PAIRS) if roles else 0
        low, high, different = turns
        return conv_id, high - low + 1 - different if different else 0, *faults, illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, marks, turns, out = None, None, None, []
        for batch in batches:
            for conv_id, turn, mark in zip(*(c.to_pylist() for c in batch.columns)):
                if marks is None or conv_id != current:
                    if marks is not None:
                        out.append(plan(current, marks, turns))
                        if len(out) >= OUTPUT_ROWS:
                            yield _batch(out, schema)
                            out = []
                    current, marks, turns = conv_id, bytearray(), [0, 0, 0]
                if mark is None:
                    continue
                marks.append(mark)
                if turn is not None and (not turns[2] or turn != turns[1]):
                    turns = [turns[0] if turns[2] else turn, turn, turns[2] + 1]
        if marks is not None:
            out.append(plan(current, marks, turns))
        if out:
            yield _batch(out, schema)
    return run


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are read by
    number, nulls first, equal numbers by role and text. A null role or text
    counts as one space. ``conversations`` (``conv_id``) names
    conversations to report even if they have no turns; their plan is empty.

    Each turn has at most one fault: ``blank`` (white space only), else ``duplicate`` (role and
    text seen before), else ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``gaps`` counts turn
    numbers missing between the first and the last, ``illegal`` neighbouring turns
    that no sound conversation has. ``audit`` lists the edits in order: K keep, R change the role,
    D delete, I insert an empty turn. Blank and duplicate turns must go.

    A conversation passes through one task in order, as a stream: what is held of
    it is one byte for each turn and what the audit itself needs.
    """
    rows = _turns(turns).withColumn("_listed", F.lit(False))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(True).alias("_listed")), allowMissingColumns=True)
    # Rows stay where they are: one conversation already lies in one partition.
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text", "_listed").orderBy("turn")) > 1
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(trimmed == "", BLANK).when(repeat, DUPLICATE)
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int")
    marked = (rows.repartition("conv_id")
              .withColumn("mark", F.when(~F.col("_listed"), 4 * fault + role))
              .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "mark"))
    id_type = turns.schema["conv_id"]
    return marked.mapInArrow(_plans(_arrow_type(id_type)), T.StructType([id_type, *PLAN]))


def _arrow_type(field: T.StructField) -> pa.DataType:
    return pa.string() if isinstance(field.dataType, T.StringType) else \
        {T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}[field.dataType]


def _edited(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, done, position, wanted, out = None, "", 0, 0, USER, []

        def insert() -> None:
            nonlocal done, position, wanted
            while audit[done:done + 1] == INSERT:
                out.append((current, position, INSERT, ROLE_NAMES[wanted], ""))
                done, position, wanted = done + 1, position + 1, NEXT[wanted]

        for batch in batches:
            for conv_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if plan is not None:  # the plan of a conversation comes before its turns
                    current, audit, done, position, wanted = conv_id, plan, 0, 0, USER
                    insert()
                    continue
                edit, done = audit[done], done + 1
                if edit != DELETE:
                    role = ROLE_NAMES[wanted] if edit == REROLE else role
                    out.append((conv_id, position, edit, role, text))
                    position, wanted = position + 1, ASSISTANT if role[:1] == "u" else USER
                insert()
            if out:
                yield _batch(out, schema)
                out = []
    return run


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` over the same turns. Rows of a
    conversation follow each other in one partition, in order.
    """
    rows = _turns(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = _in_order(rows.withColumn("_turn", F.col("audit").isNull()), "_turn")
    id_type = turns.schema["conv_id"]
    schema = T.StructType([id_type, T.StructField("position", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("edit", "role", "text")]])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited(_arrow_type(id_type)), schema)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    Takes the result of :func:`apply_repairs` as it is and reads it as a stream,
    so a conversation of any length is digested without being held.
    """
    id_type = repaired.schema["conv_id"]
    schema = pa.schema([("conv_id", _arrow_type(id_type)), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, out = None, None, []
        for batch in batches:
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if out:
                yield _batch(out, schema)
                out = []
        if digest:
            yield _batch([(current, digest.hexdigest())], schema)
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(
        run, T.StructType([id_type, T.StructField("repaired_sha256", T.StringType())]))
