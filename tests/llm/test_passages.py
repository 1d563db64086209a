"""Repeated passages against the words that documents share."""

import random

import numpy as np

from workclock.llm.passages import cut, gear_hashes, repeated_passages


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvwyzäß") for _ in range(rng.randrange(2, 10))) for _ in range(n))


def test_gear_hash_rolls_over_sixteen_bytes():
    from workclock.llm.passages import GEAR

    data = np.frombuffer(prose(random.Random(1), 30).encode(), np.uint8)
    rolled, h = [], 0
    for b in data:
        h = ((h << 1) + int(GEAR[b])) % 2**16
        rolled.append(h)
    assert gear_hashes(data).tolist() == rolled


def test_cuts_part_the_text_and_survive_an_insertion():
    rng = random.Random(2)
    text = prose(rng, 400)
    pieces = lambda t: [t.encode()[a:b] for ends in [cut(np.frombuffer(t.encode(), np.uint8)).tolist()] for a, b in zip([0, *ends], ends)]
    before, after = pieces(text), pieces(text[:700] + "insertion" + text[700:])
    assert b"".join(before).decode() == text
    assert all(p.decode() for p in before) and min(map(len, before[:-1])) > 16
    assert len(set(before) - set(after)) <= 4
    assert [pieces(t) for t in ("", "a", "a" * 5000)] == [[], [b"a"], [b"a" * 5000]]


def test_shared_passages_are_found_where_they_stand(documents):
    rng = random.Random(3)
    shared = [prose(rng, 51 + i) for i in range(30)]
    rows, at = [], {}
    for i in range(120):
        before, passage = prose(rng, rng.randrange(80)), shared[i % 60] if i % 60 < 30 else prose(rng, 60)
        rows.append((i, f"{before} {passage} {prose(rng, rng.randrange(80))}"))
        if i % 60 < 30:
            at[i] = (len(before) + 1, len(before) + 1 + len(passage))
    found = {r.doc_id: r for r in repeated_passages(documents(rows)).collect()}
    assert set(found) == set(at)
    for i, (start, end) in at.items():
        # The blanks around a passage, and by chance a letter more, are alike too.
        assert start - 3 <= found[i].start and found[i].end <= end + 3
        assert found[i].first_doc_id == i % 60 and found[i].is_copy == (i >= 60)


def test_cutting_out_copies_leaves_each_passage_once(documents):
    rng = random.Random(5)
    for own_words, passage_words in ((60, 200), (200, 60)):
        before, passage, after = prose(rng, own_words), prose(rng, passage_words), prose(rng, own_words)
        short = prose(rng, 15)
        whole = f"{before} {passage} {after} {short} {before[::-1]}"
        texts = {1: f"{prose(rng, 40)} {passage} {prose(rng, 40)} {short} {prose(rng, 40)}", 2: whole, 3: whole}
        found = repeated_passages(documents(list(texts.items()))).collect()
        for r in sorted(found, key=lambda r: -r.start):
            assert (r.first_doc_id < r.doc_id) == r.is_copy
            if r.is_copy:
                texts[r.doc_id] = texts[r.doc_id][:r.start] + texts[r.doc_id][r.end:]
        left = "\n".join(texts.values())
        # A passage's ends share chunks with the text around it and may stay.
        assert [left.count(t) for t in (before[:-60], passage[60:-60], after[60:], before[::-1])] == [1, 1, 1, 1]
        assert short in texts[2] and texts[3] == ""


def test_odd_rows(documents):
    text = prose(random.Random(4), 60)
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "x" * 100_000)]
    assert repeated_passages(documents(rows)).count() == 0
    rows = documents([*rows, (4, text)]).selectExpr("*", "1 as row", "2 as digest", "3 as start", "4 as home")
    assert sorted((r.doc_id, r.is_copy) for r in repeated_passages(rows).collect()) == [(1, False), (1, False), (4, True)]
    assert repeated_passages(documents([])).count() == 0
