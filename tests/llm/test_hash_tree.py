"""The hash-tree manifest against one built with plain hashing."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoverykit.llm import hash_tree


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _expected(rows) -> list[tuple]:
    """``id, leaf, subroot, root, proof, folded root`` of ``(group, id, leaf, candidate)`` rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [_levels([r[2] for r in members]) for members in groups.values()]
    top, found = _levels([t[-1][0] for t in trees]), []
    for g, members in enumerate(groups.values()):
        for i, (_, row_id, leaf, node) in enumerate(members):
            siblings = []
            for levels, place in ((trees[g], i), (top, g)):
                for nodes in levels[:-1]:
                    run, slot = nodes[place // 8 * 8:place // 8 * 8 + 8], place % 8
                    siblings += run[:slot] + run[slot + 1:]
                    node, place = _hash(*run[:slot], node, *run[slot + 1:]), place // 8
            found.append((row_id, leaf, trees[g][-1][0], top[-1][0], _hash(*siblings), node))
    return found


def _folded(spark, rows, out_dir, levels=hash_tree.LEVELS):
    table = spark.createDataFrame(rows, "lang string, n long, leaf string, candidate string").repartition(3)
    # A column with a name that the tree uses itself.
    manifest = hash_tree.write_manifest(table.withColumn("place", F.lit("x")), "lang", "n", out_dir, levels)
    return hash_tree.fold_candidates(manifest).collect()


@pytest.mark.parametrize("levels", [1, 3])
def test_roots_and_proofs_equal_plain_hashing(spark, out_dir, levels):
    sizes = {"en": 90, "de": 65, "fr": 64, "a:b": 9, "": 8, None: 1, **{f"x{i}": 1 for i in range(5)}}
    rows = [(lang, i * 7 % 1009, _hash(str(lang), str(i)), _hash(str(lang), str(i), "!" * (i % 3)))
            for lang, n in sizes.items() for i in range(n)]
    found = _folded(spark, rows, f"{out_dir}/t", levels)
    assert sorted(tuple(r)[:-1] for r in found) == sorted(_expected(rows))
    changed = {r[2] for r in rows if r[2] != r[3]}
    assert all(r.verified == (r.leaf not in changed) for r in found)


def test_one_group_may_hold_most_rows(spark, out_dir):
    rows = [("en", i, _hash(str(i)), _hash(str(i))) for i in range(5000)] + [("de", 1, _hash("x"), _hash("y"))]
    found = _folded(spark, rows, f"{out_dir}/t")
    assert sorted(tuple(r)[:-1] for r in found) == sorted(_expected(rows))


def test_repeated_rows_missing_ids_and_empty_tables(spark, out_dir):
    rows = [("en", i // 3, _hash(str(i // 3)), _hash(str(i // 3))) for i in range(40)]
    rows += [(None, None, _hash("-"), _hash("-"))] * 3
    found = _folded(spark, rows, f"{out_dir}/t")
    assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(map(str, _expected(rows)))
    assert _folded(spark, [], f"{out_dir}/empty") == []


def test_leaves_tell_all_values_apart(spark):
    texts = [None, "", "-", "1:a", "é\n", "long " * 100_000]
    rows = spark.createDataFrame([(None, t) for t in texts] + [(5, "a"), (51, "")], "n long, t string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    found = rows.select("n", "t", hash_tree.leaf_digest(["n", "t"]).alias("leaf")).collect()
    assert [r.leaf for r in found] == [_hash(field(r.n), field(r.t)) for r in found]
    assert len({r.leaf for r in found}) == len(found)


def test_a_changed_child_is_hashed_from_the_state_before_it():
    nodes = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest() for i in range(13)), np.uint8).reshape(-1, 32)
    parents, digests = hash_tree.hash_runs(nodes)
    slots = np.array([5, 4])
    changed = hash_tree.replace_child(parents, slots, nodes[:2])
    for parent, first in enumerate((0, 8)):
        run = [n.tobytes().hex() for n in nodes[first:first + 8]]
        assert digests[parent].tobytes().hex() == _hash(*run)
        run[slots[parent]] = nodes[parent].tobytes().hex()
        assert changed[parent].tobytes().hex() == _hash(*run)
    # States left of the changed child and the siblings there aren't used.
    for parent, slot in zip(parents, slots):
        parent["states"][:slot], parent["digests"][:slot] = 0, 0
    assert (hash_tree.replace_child(parents, slots, nodes[:2]) == changed).all()
