"""Cheapest repair of conversations whose turns are missing, repeated, cut off or wrongly attributed.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Edits lead through a lattice: a layer for
every turn, a node for what was said last. An auction finds the cheapest way.
Each node has a price, never more than an arc and the price where it leads. A
path grows along the cheapest arc while prices allow it; otherwise its end
raises its price and the path draws back. Prices that have converged are exact
costs, and the arcs that they just pay for make up all cheapest repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwh.llm.tables import settle

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
WHITE = " \t\n\x0b\f\r"

# What was said last: nothing yet, the system's, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A turn as the lattice sees it: the initial of its role (``o`` for others), a capital if it is truncated, GONE if it must go.
GONE, END = "x", ""

#: Turns of equal number are ordered by role, the start of their text, then its digest.
ORDER = ["turn", "role", "opening", "digest"]


class Arc(NamedTuple):
    edit: str
    cost: int
    #: Whether the arc leads to the next turn's layer; an insertion stays in its own.
    onward: bool
    to: int


class Layer(NamedTuple):
    #: Converged prices of the four nodes above the least of them, which is ``base`` more than the next layer's.
    prices: tuple[int, ...]
    base: int
    #: For each node, the edits of the first cheapest way to the next layer, and where it leads.
    ways: tuple[tuple[str, int], ...]


def _arcs(turn: str, node: int) -> list[Arc]:
    """All edits at a node, in the order of their letters."""
    expected, then = ("a", ASSISTANT) if node == USER else ("u", USER)
    insert = Arc(INSERT, INSERT_COST, False, then)
    if turn == END:
        return [Arc("", 0, True, START), insert] if node in (START, ASSISTANT) else [insert]
    arcs = [Arc(DELETE, DELETE_COST, True, node), insert]
    if turn == GONE:
        return arcs
    cost = TRUNCATED_COST if turn.isupper() else 0
    if turn.lower() == expected:
        arcs.append(Arc(KEEP, cost, True, then))
    elif turn.lower() == "s" and node == START:
        arcs.append(Arc(KEEP, cost, True, SYSTEM))
    return [*arcs, Arc(REROLE, cost + REROLE_COST, True, then)]


@cache
def auction(turn: str, next_prices: tuple[int, ...]) -> Layer:
    """Converged prices of one turn's layer, given those of the next.

    Prices are relative to the least of their layer and differ by no more than
    two insertions, so there are few different layers and each is computed once.
    """
    arcs = [_arcs(turn, node) for node in range(4)]
    prices, converged = [0] * 4, [False] * 4
    price_at = lambda arc: arc.cost + (next_prices if arc.onward else prices)[arc.to]
    for origin in range(4):
        path = [origin]
        while not converged[origin]:
            end = path[-1]
            best = min(arcs[end], key=price_at)
            if prices[end] < price_at(best):
                prices[end] = price_at(best)
                path = path[:-1] or path
            elif best.onward or converged[best.to]:
                for node in path:
                    converged[node] = True
            else:
                path.append(best.to)
    ways = []
    for node in range(4):
        edits, onward = "", False
        while not onward:
            tight = next(arc for arc in arcs[node] if price_at(arc) == prices[node])
            edits, onward, node = edits + tight.edit, tight.onward, tight.to
        ways.append((edits, node))
    return Layer(tuple(p - min(prices) for p in prices), min(prices), tuple(ways))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the alphabetically first."""
    layers, prices, cost = [], (0, 0, 0, 0), 0
    for turn in [END, *reversed(turns)]:
        layers.append(auction(turn, prices))
        prices = layers[-1].prices
        cost += layers[-1].base
    edits, node = [], START
    for layer in reversed(layers):
        way, node = layer.ways[node]
        edits.append(way)
    return cost + prices[START], "".join(edits)


def _plan(conv_id, turns: Iterable[tuple]) -> dict:
    """Faults and edits of one conversation; ``turns`` are ``conv_id, turn, initial, fault`` rows in order."""
    faults, codes = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    illegal, numbers, first, last, before = 0, 0, None, None, None
    for _, turn, initial, fault in turns:
        if fault:
            faults[fault] += 1
        if before is not None and before + initial not in LEGAL_NEIGHBOURS:
            illegal += 1
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        code = initial if initial in ("s", "u", "a") else "o"
        codes.append(code if fault is None else code.upper() if fault == "truncated" else GONE)
        before = initial
    cost, audit = cheapest_edits("".join(codes))
    gaps = 0 if first is None else last - first + 1 - numbers
    return {"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def _prepared(turns: DataFrame) -> DataFrame:
    said = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), said("role"), said("text")).withColumns(
        {"opening": F.left("text", F.lit(32)), "digest": F.unhex(F.sha2("text", 256))}
    )


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition and in order. Tasks read it as a stream, so a long one needs no more memory."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are single
    spaces, turns without a number come first, rows without ``conv_id`` are left
    out. Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate,
    truncated`` (turns by their first fault), ``illegal`` (neighbouring roles),
    ``cost, audit`` (edits in order: K keep, R change the role, D delete, I insert).
    An empty table gives an empty result.
    """
    prepared = _prepared(turns)
    written = F.rtrim("text", F.lit(WHITE))
    faults = (
        F.when(written == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    copy = F.expr("row_number() over (partition by conv_id, role, digest order by turn)")
    judged = prepared.repartition("conv_id").withColumn("copy", copy).withColumn("fault", faults)
    # Still partitioned by conversation: only the order within changes, and texts stay behind.
    ordered = judged.select("conv_id", F.left("role", F.lit(1)).alias("initial"), "fault", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = f"conv_id {kind}, {counts}, audit string"
    arrow = _arrow_schema(turns, schema)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_plan(i, own) for i, own in groupby(_rows(batches), itemgetter(0))), arrow)

    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(plan, schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


def _edited(own: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` of the repaired turns; the first row of a conversation holds its edits."""
    rows = iter(own)
    last = ""
    for edit in next(rows)[-1]:
        role, text = next(rows)[1:] if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield edit, role, text


def _with_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, role, text`` in order, each conversation after a row with its edits as text."""
    edits = plans.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("part"))
    both = _prepared(turns).withColumn("part", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    return _in_order(both, "part").select("conv_id", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id, place`` (from 0)``, role, text, edit``. ``plans`` is from ``plan_repairs``."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place int, role string, text string, edit string"
    arrow = _arrow_schema(turns, schema)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((
            {"conv_id": i, "place": place, "role": role, "text": text, "edit": edit}
            for i, own in groupby(_rows(batches), itemgetter(0))
            for place, (edit, role, text) in enumerate(_edited(own))
        ), arrow)

    return _with_edits(turns, plans).mapInArrow(mend, schema)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each mended conversation, written as ``role:text`` lines."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    arrow = _arrow_schema(turns, schema)

    def digest(own: Iterable[tuple]) -> str:
        sha = hashlib.sha256()
        for place, (_, role, text) in enumerate(_edited(own)):
            sha.update(f"{'\n' if place else ''}{role}:{text}".encode())
        return sha.hexdigest()

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"conv_id": i, "repaired_sha256": digest(own)} for i, own in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, arrow)

    return _with_edits(turns, plans).mapInArrow(mend, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan and the digest of every id in ``conversations``, also of those without turns."""
    plans = settle(plan_repairs(turns))
    known = conversations.where("conv_id is not null").select("conv_id").distinct()
    report = known.join(plans, "conv_id", "left").join(repaired_digests(turns, plans), "conv_id", "left")
    return report.fillna(0).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
