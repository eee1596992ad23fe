"""Filter interactions against a plain run of every order, on small rows made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from ledgerlens.llm.filter_audit import audit_filters, later_copies, split_words

COLUMNS = "row long, doc_id long, part string, text string, good boolean, toxic boolean, filter string, earlier int, member int"
MARKS = {"good": "good_lost", "toxic": "toxic_lost"}


def judged(spark, rows):
    table = spark.createDataFrame([(i, *r, "f", 1, 2) for i, r in enumerate(rows)], COLUMNS)
    failing = {"S": table.where(F.size(split_words(F.col("text"))) < 3), "D": table.where(F.col("text").rlike("[$%]")),
               "R": later_copies(table, "doc_id", "text")}
    return audit_filters(table, failing, "row", "part", MARKS)


def test_every_order_equals_a_plain_run(spark):
    """Copies, repeated ids, null ids, parts and marks, and a part that no filter touches."""
    texts = ["a b c d", "a $", "a b c %", "", "$ %", "one two three four", "a b c d", "a $", "\t a  b\n"]
    rows = [(i // 2 if i % 11 else None, "xy"[i % 2] if i % 5 else None, texts[i * 7 % len(texts)], [True, False, None][i % 3], i % 4 == 0)
            for i in range(80)] + [(1000, "clean", "nothing wrong with this", True, None)]
    first = {}
    for doc_id, _, text, *_ in rows:
        if doc_id is not None:
            first[text] = min(first.get(text, doc_id), doc_id)
    fails = [{name for name, bad in {
        "S": len(re.findall(r"[^\x20\x09-\x0D]+", text)) < 3, "D": re.search("[$%]", text),
        "R": doc_id is not None and first[text] < doc_id}.items() if bad} for doc_id, _, text, *_ in rows]
    expected = {}
    for part in {r[1] for r in rows}:
        inside = [(f, r[3], r[4]) for f, r in zip(fails, rows) if r[1] == part]
        taken = {name: 0 for name in "DRS"}
        for order in permutations("DRS"):
            left = inside
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                taken[name] += len(gone)
                expected[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(name in r[0] for r in inside) - len(gone), sum(r[0] == {name} for r in inside),
                    sum(bool(r[1]) for r in gone), sum(bool(r[2]) for r in gone)]
        for (where, order, step), counts in expected.items():
            if where == part:
                counts.append(taken[order[step - 1]])
    found = judged(spark, rows)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()} == expected


def test_no_rows(spark):
    assert judged(spark, []).count() == 0


def test_words_end_at_ascii_white_space_only(spark):
    texts = ["", " \t ", "a", "\x0b a\xa0b  c\r\n", "x" * 100_000 + " y"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(split_words(F.col("text"))).collect()
    assert [r[0] for r in found] == [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]


def test_sets_of_earlier_filters_are_not_broadcast(spark):
    plan = judged(spark, [(1, "x", "a $", True, False)])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Join LeftSemi" in plan
    assert all("rightHint=(strategy=merge)" in line for line in plan.splitlines() if "Join LeftAnti" in line or "Join LeftSemi" in line)
