"""Test the Merkle manifest against a pure-Python reference tree."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, numbered
from tests.support import AttrDict, assert_rows_equal
from watchmill.llm.merkle import TreeShape, build_manifest, verify_dataset
from watchmill.llm.queries import MANIFEST_FIELDS, manifest_proofs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(doc: dict) -> str:
    values = [doc.get(field) for field in MANIFEST_FIELDS]
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, index in zip(proofs, indices):
            chunk, offset = chunks[index // fan_out], index % fan_out
            proof.append(
                dict(left="".join(chunk[:offset]), right="".join(chunk[offset + 1 :]))
            )
        nodes, indices = [digest("".join(chunk)) for chunk in chunks], [
            index // fan_out for index in indices
        ]
    return nodes[0], proofs


def expected_manifest(docs: list[dict], fan_out: int = 8) -> list[AttrDict]:
    groups = defaultdict(list)
    leaves = [AttrDict(doc, leaf=leaf_hash(doc)) for doc in docs]
    for doc in sorted(
        leaves, key=lambda doc: (doc.doc_id is not None, doc.doc_id, doc.leaf)
    ):
        groups[doc.lang is not None, (doc.lang or "").encode()].append(doc)
    subtrees = {
        key: tree([doc.leaf for doc in groups[key]], fan_out) for key in sorted(groups)
    }
    root, upper_proofs = tree([subroot for subroot, _ in subtrees.values()], fan_out)
    return [
        AttrDict(doc, subroot=subroot, root=root, proof=lower + upper)
        for (key, (subroot, lower_proofs)), upper in zip(subtrees.items(), upper_proofs)
        for doc, lower in zip(groups[key], lower_proofs)
    ]


def test_manifest_proofs_detect_altered_texts(spark, corpus_dir, corpus):
    expected = expected_manifest(corpus)
    for row in expected:
        is_altered = row.text and zlib.crc32(str(row.doc_id).encode()) % 3 == 0
        node = (
            leaf_hash(row | dict(text=row.text.encode().lower().decode()))
            if is_altered
            else row.leaf
        )
        for step in row.proof:
            node = digest(step["left"] + node + step["right"])
        siblings = "".join(step["left"] + step["right"] for step in row.proof)
        row.update(
            proof_sha256=digest(siblings), folded_root=node, verified=node == row.root
        )
    assert {row.verified for row in expected} == {True, False}
    assert_rows_equal(manifest_proofs(spark, corpus_dir), expected)


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(8, 1)])
def test_manifest_matches_reference_at_fan_out_and_block_boundaries(spark, shape):
    langs = [None, "", "a", "B", "é", "￿", "😀", *"cdefgh"]
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 28, 64, 65, 81, 82]
    docs = [
        dict(doc_id=5 - n, text=f"text {n}", lang=lang)
        for lang, size in zip(langs, sizes)
        for n in range(size)
    ]
    docs += [
        *numbered(EDGE_CASE_TEXTS, lang="odd") * 2,
        dict(doc_id=0, text="same id", lang="odd"),
        dict(lang="odd"),
    ]
    assert_rows_equal(
        build_manifest(create_docs_df(spark, docs), MANIFEST_FIELDS, shape=shape),
        expected_manifest(docs, shape.fan_out),
    )


def test_root_equals_leaf_hash_for_single_large_document(spark):
    docs = numbered(["long " * 1_000_000])
    leaf = leaf_hash(docs[0])
    assert_rows_equal(
        build_manifest(create_docs_df(spark, docs), MANIFEST_FIELDS),
        [(0, leaf, leaf, leaf, [])],
    )


def test_verify_dataset_trusts_only_the_root_hash(spark):
    docs = numbered(["kept", "edited", "lost", "doubled", "forged", None], lang="aa")
    manifest_df = build_manifest(create_docs_df(spark, docs), MANIFEST_FIELDS)
    forged_doc = docs[4] | dict(text="forgery")
    replica = [
        docs[0],
        docs[1] | dict(text="Edited"),
        docs[3],
        docs[3],
        forged_doc,
        docs[5] | dict(text=""),
        dict(doc_id=9),
    ]
    tampered_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 4, leaf_hash(forged_doc)).otherwise(F.col("leaf")),
    )
    assert_rows_equal(
        verify_dataset(
            create_docs_df(spark, replica),
            tampered_df,
            manifest_df.first().root,
            MANIFEST_FIELDS,
        ),
        [
            (0, "verified"),
            (1, "altered"),
            (2, "missing"),
            (3, "altered"),
            (4, "altered"),
            (5, "altered"),
            (9, "added"),
        ],
    )
