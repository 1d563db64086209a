"""Near-duplicate groups against all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from workclock.llm.components import connected_components
from workclock.llm.near_duplicates import fingerprint, group_near_duplicates, link_fingerprints, lookup_keys


def groups(nodes, linked):
    """The smallest node that each one reaches."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def test_fingerprint_counts_every_shingle():
    def plain(text):
        words = text.split()
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["a", "a b c", "a b c d", "É b  c\td\ne", "a b c d " * 9, " ".join(map(str, range(100_000)))]:
        assert fingerprint(text) == plain(text)
    assert fingerprint("A b É") == fingerprint("a B É") != fingerprint("a b é")
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_up_to_four_differing_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        rows, keys = lookup_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize("block", [20_000, 30])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1}
    for center in (0, rng.getrandbits(64)):
        at = center
        for _ in range(150):  # a chain of near neighbours, and a dense group around its start
            at ^= sum(1 << b for b in rng.sample(range(64), 4))
            prints |= {at, center ^ sum(1 << b for b in rng.sample(range(12), 3))}
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = link_fingerprints(table, block=block)
    pairs = [(signed(a), signed(b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    found = [tuple(r) for r in links.collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, pairs))
    want = groups(map(signed, prints), pairs)
    assert groups(map(signed, prints), found) == want
    named = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: named.get(n, n) for n in want} == want


def test_components_of_nodes_with_many_links(spark):
    rng = random.Random(3)
    # Hubs above, below and among their neighbours, and a path from one to the next.
    links = [(hub, n) for hub, near in ((5000, range(1000, 3000)), (1, range(3000, 4500)), (6500, range(6000, 7000))) for n in near if n != hub]
    links += [(4400, 8001), (8001, 8000), (8000, 2000)] + [(n, n + 1) for n in range(9000, 9040)]
    rng.shuffle(links)
    nodes = {n for link in links for n in link}
    found = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert len(found) == len(nodes) and dict(found) == groups(nodes, links)


def test_copies_nulls_and_repeated_rows(documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (7, text.upper()), (8, "else"), (None, text), (None, "only here"), (9, None), (4, "")]
    found = sorted(((r.doc_id or 0, r.component_id) for r in group_near_duplicates(
        documents(rows).selectExpr("*", "1 as print", "2 as component")).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (7, 3), (8, 8), (0, 3), (0, None), (9, 4), (4, 4)], key=str)
    assert group_near_duplicates(documents([])).count() == 0
