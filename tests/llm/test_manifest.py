"""Merkle proofs against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fabula.llm import manifest

hashed = lambda text: sha256(text.encode()).hexdigest()


def plain_leaf(row, n_chars):
    fields = [row[0], row[3], row[2], n_chars, row[1]]
    return hashed("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """Root, and for each node its siblings as (digest, whether on the left)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            pair = nodes[place - place % 2:place - place % 2 + 2]
            if len(pair) == 2:
                proofs[i].append((pair[1 - place % 2], place % 2 == 1))
            else:
                proofs[i].append(("", False))
        nodes = [hashed("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], proofs


def plain_manifest(rows):
    leaves = [(r, plain_leaf(r, None if r[1] is None else len(r[1]))) for r in rows]
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for language in languages:
        own = sorted((x for x in leaves if x[0][2] == language), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
        trees.append((own, *plain_tree([leaf for _, leaf in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, proofs), rest in zip(trees, upper, strict=True):
        for (row, leaf), proof in zip(own, proofs, strict=True):
            changed = row[0] is not None and row[0] % 3 == 0 and row[1] is not None
            digest = plain_leaf(row, len(row[1]) + 1) if changed else leaf
            for other, on_left in proof + rest:
                digest = hashed(other + digest if on_left else digest + other)
            found.append((row[0], leaf, subroot, root, hashed("".join(d for d, _ in proof + rest)), digest, digest == root))
            assert (digest == root) != changed
    return found


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_tree(documents, levels):
    rows = [(i * 7 % 101, f"text {i} é", ["en", "en", "de", None, f"l{i % 9}"][i % 5], "web") for i in range(90)]
    got = manifest.verify(documents(rows), offered(), levels).collect()
    assert sorted(map(tuple, got)) == sorted(plain_manifest(rows))


def test_proofs_of_odd_rows(documents, edge_rows):
    got = manifest.verify(documents(edge_rows), offered()).collect()
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_manifest(edge_rows) if edge_rows else [], key=key)


def offered():
    """Every third document claims one character more than it has."""
    return manifest.leaf_digest(n_chars=F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))


def test_versions_share_all_nodes_but_the_changed_path():
    tree = manifest.grow([hashed(str(i)) for i in range(13)], 4)
    version = manifest.exchanged(tree, 4, 5, hashed("new"))
    assert version.right is tree.right and version.left.left is tree.left.left
    assert version.left.right.right is tree.left.right.right and version.digest != tree.digest
    assert manifest.exchanged(tree, 4, 5, hashed("5")) == tree
