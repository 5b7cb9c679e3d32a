"""The dataset manifest against a tree that is built node by node, on rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortframe.llm.merkle import folded, manifest, row_hash, siblings_hash

SCHEMA = "doc_id long, source string, leaf string, tree string, root string"  # "tree" and "root" clash with names of the operator


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(leaves):
    """Root and, for each leaf, the siblings before and after it in each level."""
    nodes, below, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        nodes, below = [hashed(*nodes[run[0] : run[-1] + 1]) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def made_up():
    """Invented rows: one source with most of them, one of 17, one of 16, one of a single row, the null source, repeated rows."""
    sizes = {"large": 300, "é": 17, "b": 16, "a": 1, "": 2, None: 3}
    rows = [(i * 3 + len(source or "x"), source) for source, size in sizes.items() for i in range(size)]
    rows += [(None, "b"), (3, "a"), (3, "a")]
    return [(i, source, hashed(str(i), str(source)), "x", "y") for i, source in rows]


def test_manifest(spark):
    rows = made_up()
    groups = {}
    for i, source, leaf, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((i, leaf))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf for _, leaf in groups[s]]) for s in sources}
    root, above = grown([trees[s][0] for s in sources])
    expected = [
        (str(i), str(s), leaf, "x", trees[s][0], root, proof + onward)
        for s, onward in zip(sources, above)
        for (i, leaf), proof in zip(groups[s], trees[s][1])
    ]
    frame = manifest(spark.createDataFrame(rows, SCHEMA))
    assert frame.columns == ["doc_id", "source", "leaf", "tree", "subroot", "root", "proof"]
    found = [(str(r.doc_id), str(r.source), r.leaf, r.tree, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in frame.collect()]
    assert sorted(found) == sorted(expected)
    assert frame.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert frame.where(folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


@pytest.mark.parametrize("rows", [[], [(7, "a", hashed("7"), "x", "y")]])
def test_smallest_tables(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA)).select("leaf", "subroot", "root", siblings_hash(F.col("proof"))).collect()
    assert [tuple(r) for r in found] == [(leaf, leaf, leaf, hashed()) for _, _, leaf, *_ in rows]


def test_row_hash(spark):
    rows = spark.createDataFrame([(12, "é", None), (None, "", "x" * 100_000)], "a long, b string, c string")
    found = [r[0] for r in rows.select(row_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [hashed("2:12", "2:é", "-"), hashed("-", "0:", "100000:", "x" * 100_000)]
