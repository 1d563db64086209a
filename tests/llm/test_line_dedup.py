"""Boilerplate lines against a direct definition."""

import random

from workclock.llm.line_dedup import remove_boilerplate


def expected(rows, min_sites):
    sites, home = {}, {}
    for doc, text, site in rows:
        for line in set((text or "").split("\n")):
            if line.strip():
                sites.setdefault(line, set()).add(site)
                home[line] = min(home.get(line, doc), doc)
    gone = lambda doc, line: line.strip() and len(sites[line]) >= min_sites and home[line] != doc
    return {doc: None if text is None else "\n".join(x for x in text.split("\n") if not gone(doc, x)) for doc, text, _ in rows}


def test_lines_on_many_sites_stay_once(documents):
    rng = random.Random(3)
    # Line k stands on about k sites, so some spreads lie right at the threshold.
    rows = [(i, "\n".join(f"line {k}" for k in range(20) if rng.random() < k / 20 and i % 20 <= k) + f"\nown {i}\n\n", f"s{i % 20}")
            for i in range(200)]
    rows += [(900, None, "s1"), (901, "", None), (902, "line 19", None), (903, " \n \n", "s2")]
    for least in (2, 10, 15):
        found = {r.doc_id: r.text for r in remove_boilerplate(documents(rows), least).collect()}
        assert found == expected(rows, least)


def test_repeated_rows_and_other_columns(documents):
    rows = [(1, "shared\na", "x"), (2, "shared\nb", "y"), (2, "shared\nb", "y"), (None, "shared", "z")]
    found = remove_boilerplate(documents(rows, extra=True).selectExpr("*", "7 as n_lines", "1 as site", "2 as position"), 3)
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in found.collect()) == [
        (0, "", 1), (1, "shared\na", 0), (2, "b", 1), (2, "b", 1)]
    assert found.columns.count("n_lines") == 1


def test_counts_are_those_of_either_sql_mode(spark, documents):
    rows = [(1, "shared\na", "x"), (2, "shared", "y"), (3, None, "z")]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            found = remove_boilerplate(documents(rows), 2).collect()
            assert {r.doc_id: (r.n_lines, r.n_removed) for r in found} == {1: (2, 0), 2: (1, 1), 3: (0, 0)}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_no_documents(documents):
    assert remove_boilerplate(documents([])).count() == 0
