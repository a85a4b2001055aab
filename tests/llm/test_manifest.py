"""The manifest against a plain version that rebuilds the whole tree for every changed row."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickforge.llm import manifest


def H(parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    texts = [None if v is None else str(v) for v in values]
    return H("-" if t is None else f"{len(t.encode())}:{t}" for t in texts)


def climb(nodes, at):
    """The top node, and the siblings of node ``at`` on the way there."""
    proof = []
    while len(nodes) > 1:
        run = at // 8
        proof += [x for k, x in enumerate(nodes[run * 8 : run * 8 + 8]) if run * 8 + k != at]
        nodes, at = [H(nodes[k : k + 8]) for k in range(0, len(nodes), 8)], run
    return nodes[0], proof


def expected(rows):
    """rows: (group, id, text, changed text)"""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [row_hash(r[1], r[2]) for r in groups[g]] for g in names}
    subroots = [climb(leaves[g], 0)[0] for g in names]
    root = climb(subroots, 0)[0]
    found = set()
    for j, g in enumerate(names):
        for k, (_, i, text, changed) in enumerate(groups[g]):
            subroot, proof = climb(leaves[g], k)
            new = leaves[g][:k] + [row_hash(i, changed)] + leaves[g][k + 1 :]
            new = subroots[:j] + [climb(new, 0)[0]] + subroots[j + 1 :]
            folded = climb(new, 0)[0]
            found.add((i, leaves[g][k], subroot, root, H(proof + climb(subroots, j)[1]), folded, folded == root))
    return found


def folded(spark, rows, **options):
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string, new string").withColumns(
        {"leaf": F.lit("x"), "pos": F.lit(1), "tree": F.lit(2), "id": F.lit("y"), "size": F.lit(0)}
    )
    digests = [manifest.row_digest(F.col("doc_id"), F.col(c)) for c in ("text", "new")]
    return manifest.fold_changes(spark, df.repartition(3), "lang", "doc_id", *digests, **options)


@pytest.mark.parametrize("height", [1, 4])
def test_equals_rebuilt_trees(spark, height):
    rng = random.Random(height)
    groups = [None, "", "de", "é", *(f"g{k}" for k in range(7))]
    sizes = [1, 8, 9, 65, 130, 1, 2, 3, 64, 7, 1]
    rows, ids = [], rng.sample(range(10_000), sum(sizes))
    for g, n in zip(groups, sizes):
        for _ in range(n):
            text = rng.choice([None, "", "Ünï code", "A" * 3000, str(rng.random())])
            rows.append((g, ids.pop(), text, rng.choice([text, "other", None])))
    rows[3] = (rows[3][0], None, *rows[3][2:])
    got = [tuple(r) for r in folded(spark, rows, height=height).collect()]
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_one_row_no_row_and_equal_rows(spark):
    (only,) = folded(spark, [("en", 5, "a", "b")]).collect()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == H([]) and not only.verified
    assert only.folded_root == row_hash(5, "b")
    assert folded(spark, []).collect() == []
    equal = folded(spark, [("en", 5, "a", "a")] * 20).collect()
    assert len(equal) == 20 and all(r.verified for r in equal)
