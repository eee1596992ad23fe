"""Row proofs against hash trees built in plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import digest_of, fold_up, prove_rows, siblings_text

COLUMNS = "doc_id long, source string, text string, tree string, size long, place string, path int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def path(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in tree[:-1]:
        first = i // 16 * 16
        steps.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        i //= 16
    return steps


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(rows):
    leaves = rows.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), digest_of("doc_id", "source", "text").alias("digest"))
    return prove_rows(leaves)


def test_proofs_match_whole_trees(spark):
    """A tree of 3 levels, one of exactly one run, lone leaves, a null name, repeated rows and null ids."""
    rows = [(i, "big", f"é{i}" * (i % 3)) for i in range(700)] + [(i, "run", None) for i in range(16)] + [(1, None, "x"), (5, "", "y")]
    rows += [(3, "big", "é3"), (3, "big", "é3"), (None, "big", "no id")] + [(i, f"s{i:02}", "z" * 5000) for i in range(20)]
    clashing = spark.createDataFrame([(*r, "t", 1, "p", 2) for r in rows], COLUMNS).repartition(7)
    found = proofs(clashing).select(
        "tree", "leaf.id", "leaf.digest", "subroot", "root", "path", siblings_text("path").alias("joined"),
        fold_up(F.col("leaf.digest"), "path").alias("folded"), fold_up(F.sha2(F.lit("forged"), 256), "path").alias("forged"))

    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, n or ""))
    trees = {n: sorted(((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[1] == n)) for n in names}
    hashed = {n: levels([d for _, _, d in t]) for n, t in trees.items()}
    top = levels([hashed[n][-1][0] for n in names])
    expected = []
    for j, n in enumerate(names):
        for i, (known, doc_id, digest) in enumerate(trees[n]):
            steps = path(hashed[n], i) + path(top, j)
            expected.append((n or "", doc_id if known else -1, digest, hashed[n][-1][0], top[-1][0], steps))
    got = found.collect()
    assert sorted((r["tree"] or "", -1 if r["id"] is None else r["id"], r["digest"], r["subroot"], r["root"],
                   [tuple(s) for s in r["path"]]) for r in got) == sorted(expected)
    assert all(r["folded"] == r["root"] != r["forged"] for r in got)
    assert all(r["joined"] == "".join(a + b for a, b in r["path"]) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, "a", "only")]])
def test_tables_without_siblings(spark, rows):
    found = proofs(spark.createDataFrame([(*r, None, None, None, None) for r in rows], COLUMNS)).collect()
    assert [(r["root"], r["subroot"], r["path"]) for r in found] == [(leaf(*r), leaf(*r), []) for r in rows]
