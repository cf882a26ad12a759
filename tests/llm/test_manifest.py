"""The Merkle manifest against a tree built node by node, on made-up documents."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import jobs, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root, and the siblings of each leaf from the leaf up."""
    proofs, nodes = [[] for _ in digests], [(d, [k]) for k, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
            above.append((sha(*[d for d, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0][0], proofs


def leaf_of(row):
    return sha(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text")])


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 4}, {"hot": 300, "é": 82, "b": 81, "": 3, None: 10, "one": 1}])
def test_proofs_equal_a_tree_built_node_by_node(spark, sizes):
    rows = [(k * 7 % 1000, source, None if k % 5 else "en", k, None if k == 2 else f"text é {k}\nline " * (k % 3), "clash")
            for source, number in sizes.items() for k in range(number)]
    if sizes.get("hot"):
        rows += [(None, "b", None, None, None, None), (5, "b", "en", 1, "same", None), (5, "b", "en", 1, "same", None), (5, "b", "en", 1, "other", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    by_source = collections.defaultdict(list)
    for row in docs.collect():
        by_source[row["source"]].append(row)
    found = []
    for source in sorted(by_source, key=lambda s: (s is not None, (s or "").encode())):
        ordered = sorted(by_source[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        found.append((ordered, *tree([leaf_of(r) for r in ordered])))
    root, upper = tree([subroot for _, subroot, _ in found])
    expected = collections.Counter()
    for (ordered, subroot, proofs), rest in zip(found, upper):
        for row, proof in zip(ordered, proofs):
            changed = row["text"] is not None and "\n" in row["text"]
            siblings = sha(*[left + right for left, right in proof + rest])
            expected[(row["doc_id"], leaf_of(row), subroot, root, siblings, not changed)] += 1
    got = jobs.manifest_report(docs, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).collect()
    assert collections.Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got) == expected
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_columns_are_kept_and_empty_tables_stay_empty(spark):
    leaves = spark.createDataFrame([("x", 1, sha("1"), "kept", "clash")], "source string, doc_id long, leaf string, tree string, proof string")
    found = manifest.proofs(leaves)
    assert found.columns == ["source", "doc_id", "leaf", "tree", "subroot", "root", "proof"]
    assert tuple(found.first())[3:] == ("kept", sha("1"), sha("1"), [])
    assert manifest.proofs(leaves.limit(0)).count() == 0
