"""Repair the structure of conversations: find the cheapest edits after which the roles alternate as they should.

A sound conversation has at most one opening system message and then pairs of a user's and an assistant's message:
``(s?(ua)+)?`` in initials of roles.  The repair grammar, in Chomsky normal form, has one nonterminal for each way in which
a span of rows can lead from one point of that pattern to another: ``[p, q] -> [p, r] [r, q]``, and for single rows
``[p, q] -> row``, kept, deleted or under another role.  Rows may be inserted between any two, so each cell of a row is
closed under insertions.  A cell holds the least (cost, audit) of its nonterminals.

Cells are combined bottom-up by span length.  As a nonterminal names the points at both ends of its span, every split of a
span gives the same cell.  One split is enough, in halves, and equal short spans are parsed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workclock.llm.texts import WORD_BREAKS

#: Letters of the audit, and what each edit costs.  An unfinished text that stays adds to its edit.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
UNFINISHED_COST = 3
#: Which role leads from which point of the pattern to which: 0 is the start, the others follow a message of that role.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
POINTS, ENDS = range(4), (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: The longest spans whose cells are remembered.
REMEMBERED = 64

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(ways: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell = {}
    for ends, way in ways:
        if ends not in cell or way < cell[ends]:
            cell[ends] = way
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    return _least(((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (s, q), (b, y) in right.items() if r == s)


def _insertions() -> Cell:
    """The least rows to insert between any two points of the pattern."""
    none = {(p, p): (0, "") for p in POINTS}
    one = none | {(p, q): (COSTS["I"], "I") for (p, role), q in STEPS.items() if role in ROLES}
    return _joined(_joined(one, one), one)


INSERTED = _insertions()


def _row(sign: str) -> Cell:
    """The cell of one row: ``-`` if it must go, otherwise its role's initial, a capital one for an unfinished text."""
    ways = [((p, p), (COSTS["D"], "D")) for p in POINTS]
    if sign != "-":
        extra = UNFINISHED_COST if sign.isupper() else 0
        ways += [((p, q), (COSTS["K"] + extra, "K")) for (p, role), q in STEPS.items() if role == sign.lower()]
        ways += [((p, q), (COSTS["R"] + extra, "R")) for (p, role), q in STEPS.items() if role in ROLES]
    return _joined(_joined(INSERTED, _least(iter(ways))), INSERTED)


def _split(signs: str) -> Cell:
    if len(signs) == 1:
        return _row(signs)
    half = 1 << (len(signs) - 1).bit_length() - 1
    return _joined(_cell(signs[:half]), _cell(signs[half:]))


_remembered = lru_cache(1 << 16)(_split)


def _cell(signs: str) -> Cell:
    return (_remembered if len(signs) <= REMEMBERED else _split)(signs)


def cheapest_repair(signs: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair, the first by letters among equally cheap ones."""
    cell = _cell(signs) if signs else INSERTED
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def _in_order(rows: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``rows`` with what orders them within a conversation: turn, NULL first, then role and a digest of the text."""
    typed = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return typed.withColumn("digest", F.unhex(F.md5("text"))), ["conv_id", "turn", "role", "digest"]


def _named() -> Column:
    """The conversation's id as text, since pandas would turn numbers beside a NULL into inexact ones."""
    return F.col("conv_id").cast("string").alias("conv_id")


def _signs(rows: DataFrame) -> DataFrame:
    """Per conversation: the initial of each row's role and each row's first fault, as two strings in row order.

    Rows are sorted over the whole table, so a long conversation is spread over many tasks.  Each first occurrence of a role
    and text is announced by a row before it; any other is a duplicate.
    """
    rows, order = _in_order(rows)
    last = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){WORD_BREAKS}*\z", 1)
    fault = F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise(".")
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    seen = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    marked = rows.select(*order, initial.alias("initial"), fault.alias("fault")).unionByName(
        seen.select("conv_id", "first.turn", "role", "digest", F.lit("").alias("initial"), F.lit("").alias("fault")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, announced = TaskContext.get().partitionId(), 0, False
        for batch in (b for b in batches if len(b)):
            marks = batch["initial"] == ""
            first = marks.shift(fill_value=announced)
            announced = bool(marks.iloc[-1])
            batch.loc[~first & (batch["fault"] != "b"), "fault"] = "d"
            batch = batch[~marks]
            roles, faults = "".join(batch["initial"]), "".join(batch["fault"])
            starts = np.flatnonzero(np.diff(pd.factorize(batch["conv_id"], use_na_sentinel=False)[0], prepend=-1))
            spans = list(zip(starts, [*starts[1:], len(batch)]))
            yield pd.DataFrame({"conv_id": batch["conv_id"].iloc[starts], "task": task, "number": range(number, number + len(starts)),
                                "roles": [roles[a:b] for a, b in spans], "faults": [faults[a:b] for a, b in spans]})
            number += len(starts)

    parts = marked.repartitionByRange(*order).sortWithinPartitions(*order, "initial").select(_named(), "initial", "fault").mapInPandas(
        read, "conv_id string, task int, number int, roles string, faults string")
    pieces = parts.groupBy(F.col("conv_id").cast(rows.schema["conv_id"].dataType)).agg(F.array_sort(F.collect_list(F.struct("task", "number", "roles", "faults"))).alias("p"))
    return pieces.select("conv_id", F.array_join("p.roles", "").alias("roles"), F.array_join("p.faults", "").alias("faults"))


def find_repairs(rows: DataFrame) -> DataFrame:
    """Per conversation of ``rows`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    Rows follow each other by turn, NULL first, and within a turn by role and a digest of the text.  Each row's first fault
    counts: ``blank`` (no character but white space), ``duplicate`` (an earlier row has the same role and text),
    ``truncated`` (the last character ends no sentence).  ``illegal`` counts neighbours whose roles can't follow each other,
    ``gaps`` the numbers missing between the first and last turn.  ``cost`` and ``audit`` tell the repair: a letter for each
    row kept (K), put under another role (R) or deleted (D), and for each one inserted (I).

    A NULL role or text counts as an empty one, and a NULL ``conv_id`` is a conversation of its own.
    """

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def repaired(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for initials, found in zip(roles, faults):
            signs = "".join("-" if f in "bd" else (i if i in "sua" else "x").upper() if f == "t" else i if i in "sua" else "x"
                            for i, f in zip(initials, found))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            out.append((found.count("b"), found.count("d"), found.count("t"), illegal, *cheapest_repair(signs)))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    turns = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = _signs(rows).select(F.col("conv_id").alias("conv"), repaired("roles", "faults").alias("r"))
    return turns.join(found, F.col("conv_id").eqNullSafe(F.col("conv"))).select("conv_id", "gaps", "r.*")


def repair(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``, which is empty where inserted.

    ``repairs`` comes from ``find_repairs``.  Each conversation's audit is sorted before its rows and followed along them, a
    batch at a time; rows that are kept whole are never held together.
    """
    rows, order = _in_order(rows)
    audits = repairs.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")],
                            "audit")
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, at, place, last = None, "", 0, 0, ""
        for batch in batches:
            out = []

            def put(role: str, text: str) -> None:
                nonlocal place, last
                place, last = place + 1, role[:1]
                out.append((conv, place, role, text))

            def put_next(text: str) -> None:
                put(ROLES["a" if last == "u" else "u"], text)

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    at += 1
                    put_next("")

            for row in batch.itertuples(index=False):
                if row.audit is not None:
                    conv, audit, at, place, last = row.conv_id, row.audit, 0, 0, ""
                else:
                    edit = audit[at]
                    at += 1
                    if edit == "K":
                        put(row.role, row.text)
                    elif edit == "R":
                        put_next(row.text)
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])

    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:])
            .select(_named(), "role", "text", "audit").mapInPandas(follow, "conv_id string, place long, role string, text string")
            .withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType)))


def digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: ``repaired_sha256``, the SHA-256 of its messages as ``role:text``, joined by line feeds.

    A digest is one running value, so a conversation's messages pass through one task, in order and a batch at a time.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, running = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.place == 1:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = row.conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{row.role}:{row.text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running:
            yield pd.DataFrame({"conv_id": [conv], "repaired_sha256": [running.hexdigest()]})

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(_named(), "place", "role", "text")
            .mapInPandas(digest, "conv_id string, repaired_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType)))


def diagnosed_conversations(rows: DataFrame) -> DataFrame:
    """``find_repairs`` with the digest of each repaired conversation; that of nothing if no message is left."""
    repairs = find_repairs(rows)
    found = digests(repair(rows, repairs)).withColumnRenamed("conv_id", "conv")
    return repairs.join(found, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        repairs["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
