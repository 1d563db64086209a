"""Repaired conversations against a search through all ways to edit them.  All messages here are made up for the test."""

import hashlib
import heapq
import random
import re

from workclock.llm.conversations import diagnosed_conversations, cheapest_repair, find_repairs, repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """The least (cost, audit, messages): a search over edits from left to right, each state kept with its whole way."""
    heap, done = [(0, "", 0, ())], set()
    best = None
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in out)
        if best is not None and cost > best[0]:
            break
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if (audit, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((audit, roles))
        if audit.count("I") < len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", at, out + ((role, ""),)))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, out + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, out + ((other, text),)))
    return best


def plain_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        core = text.strip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not core else "duplicate" if (role, text) in seen else
                    "truncated" if core[-1] not in ".!?" else None))
        seen.add((role, text))
    return out


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why?", "Well", " \n", "", "Go on. ", "And then"]
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts)) for _ in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    talks = {i: made_up(rng, rng.randrange(1, 6)) for i in range(120)}
    rows = [(i, 2 * t, *row) for i, talk in talks.items() for t, row in enumerate(talk)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in diagnosed_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        faults, r = plain_faults(talk), found[i]
        cost, audit, out = plain_repair(faults)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [sum(f[2] == kind for f in faults) for kind in ("blank", "duplicate", "truncated")]
        initials = "".join(role[0] for role, _ in talk)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == len(talk) - 1


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, "user", "First."), (1, 0, "assistant", "Second."), (1, 0, "assistant", "Second."), (1, 5, None, "Third."),
            (1, 6, "assistant", None), (None, 1, "user", "Alone."), (2, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as audit", "1 as place")
    found = {r.conv_id: r for r in find_repairs(table).collect()}
    assert found[1].asDict() == dict(conv_id=1, gaps=4, blank=1, duplicate=1, truncated=0, illegal=3, cost=12, audit="KKDDD")
    assert (found[None].audit, found[None].cost, found[2].audit, found[2].gaps) == ("KI", 3, "D", 0)
    repaired = [tuple(r) for r in repair(table, find_repairs(table)).collect()]
    assert sorted(repaired, key=str) == sorted([(1, 1, "user", "First."), (1, 2, "assistant", "Second."), (None, 1, "user", "Alone."),
                                                (None, 2, "assistant", "")], key=str)
    assert diagnosed_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation(spark):
    n = 30_000
    rows = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Number ', id, '.') as text")
    r = diagnosed_conversations(rows.where("id <> 1001").repartition(9)).first()
    assert (r.gaps, r.illegal, r.cost, r.audit) == (1, 1, 3, "K" * 1001 + "I" + "K" * (n - 1002))


def test_nothing_to_repair():
    assert cheapest_repair("") == (0, "") and cheapest_repair("suaua") == (0, "KKKKK")
    assert cheapest_repair("s") == (4, "D") and cheapest_repair("U") == (4, "D")
