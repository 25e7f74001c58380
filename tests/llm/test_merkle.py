"""The Merkle manifest against trees built level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crease.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of nodes, and for each one the siblings on its way up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(siblings, places, strict=True):
            way += [nodes[place ^ 1]] if place ^ 1 < len(nodes) else []
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], siblings


def plain_manifest(rows):
    parts = defaultdict(list)
    for doc, lang, text in rows:
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        parts[lang].append((doc is not None, doc or 0, digest(field(doc), field(lang), field(text))))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(parts[lang])]) for lang in order]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for lang, (subroot, siblings), more in zip(order, trees, above, strict=True):
        found += [(leaf, subroot, root, digest(*way, *more)) for (*_, leaf), way in zip(sorted(parts[lang]), siblings, strict=True)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 37, "de": 8, None: 5, "é": 1, "z": 64}, {"a": 2, "b": 129}])
def test_manifest_equals_a_tree_built_level_by_level(spark, sizes):
    rows = [(i * 7 % 1000, lang, f"ünï {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [rows[0], rows[0], (None, "en", None), (rows[0][0], "en", "same id")] if len(rows) > 1 else []
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, witness string, place int")
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest("doc_id", "lang", "text").alias("leaf"), F.lit(1).alias("place"))
    found = merkle.build_manifest(leaves, "lang", ["doc_id"], block=8)  # a small block makes several levels of blocks
    checked = found.withColumn("followed", merkle.follow_witness("leaf", "witness")).withColumn("proof", merkle.witness_digest("witness")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in checked) == plain_manifest(rows)
    assert all(r.followed == r.root and r.place == 1 for r in checked)
    wrong = found.select(merkle.follow_witness(F.sha2(F.concat("leaf", F.lit("changed")), 256), "witness").alias("r"), "root")
    assert wrong.where("r = root").count() == 0


def test_no_rows_no_leaves(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.build_manifest(empty, "lang", ["doc_id"]).count() == 0
