"""Test the block-partitioned, persistent Merkle tree against an in-memory reference built level by level."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from foresift.llm.merkle_manifest import (
    FIELDS,
    Node,
    build_merkle_manifest,
    verify_documents,
)
from foresift.llm.queries import dataset_manifest
from foresift.sources.tables import read_table
from foresift.sources.workspace import store
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in FIELDS)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(digest, proof):
    for sibling, on_left in proof:
        digest = sha256(sibling, digest) if on_left else sha256(digest, sibling)
    return digest


def build_reference_tree(nodes):
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> len(proof)
            proof.append(([*nodes, ""][node_index ^ 1], node_index % 2 == 1))
        nodes = [sha256(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def build_reference_manifest(rows):
    """Yield each row with its language subtree root, the Merkle root and its inclusion proof."""

    def language_key(row):
        return row["lang"] is not None, (row["lang"] or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            language_key(row),
            row["doc_id"] is None,
            row["doc_id"] or 0,
            leaf(row),
        ),
    )
    language_groups = [list(group) for _, group in groupby(sorted_rows, language_key)]
    subtrees = [
        build_reference_tree(list(map(leaf, group))) for group in language_groups
    ]
    root, subroot_proofs = build_reference_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, proofs), subroot_proof in zip(
        language_groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def test_update_copies_path_and_shares_unchanged_nodes():
    original = Node.over(Node.over(Node("a"), Node("b")), Node.over(Node("c")))
    proofs = list(original.proofs())
    assert (original.digest, proofs) == build_reference_tree(["a", "b", "c"])
    new_leaf, parent, root = original.revised(proofs[1], "x")
    assert (
        root.digest == build_reference_tree(["a", "x", "c"])[0]
        and original.children[0].children[1].digest == "b"
    )
    assert root.children[0] is parent and root.children[1] is original.children[1]
    assert (
        parent.children[1] is new_leaf
        and parent.children[0] is original.children[0].children[0]
    )


@pytest.mark.parametrize("block_height", [2, 10])
def test_manifest_and_versions_match_reference_on_edge_cases(corpus, block_height):
    doc_counts = {"": 1, "de": 1, "é": 4, "z": 5, "Z": 16, "en": 30}
    rows = [
        (n * 7 % 31, generate_text(n, 3), lang, "web")
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    docs_df = corpus(rows + make_edge_case_rows()).selectExpr(
        "*",
        "length(text) AS n_chars",
        "IF(doc_id % 3 = 0, nullif('new', lang), text) AS `new.text`",
        "0 AS tree",
    )
    expected = []
    for row, subroot, root, proof in build_reference_manifest(
        docs_df.toArrow().to_pylist()
    ):
        new_leaf = leaf({**row, "text": row["new.text"]})
        copied_path = (
            [fold(new_leaf, proof[:level]) for level in range(len(proof) + 1)]
            if new_leaf != leaf(row)
            else None
        )
        proof_steps = [f"{sibling}{on_left}".lower() for sibling, on_left in proof]
        expected.append(
            (
                row["doc_id"],
                leaf(row),
                subroot,
                root,
                proof_steps,
                copied_path,
                fold(new_leaf, proof),
            )
        )
    manifest_df = build_merkle_manifest(
        docs_df, {"text": "new.text"}, block_height=block_height
    )
    assert_rows_equal(
        manifest_df.withColumn(
            "proof", expr("transform(proof, one -> one.sibling || one.on_left)")
        ),
        expected,
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark, tables_dir):
    leaf_hash = sha256("1:7---0:")
    assert_rows_equal(
        dataset_manifest(spark, tables_dir(documents=[{"doc_id": 7, "text": ""}])),
        [(7, leaf_hash, leaf_hash, leaf_hash, [])],
    )
    assert dataset_manifest(spark, tables_dir(documents=[])).count() == 0


def test_tampered_rows_and_forged_proofs_fail_verification(spark, tables_dir):
    folder = tables_dir(
        documents=[
            {"doc_id": n, "text": generate_text(n, 5), "lang": "en"} for n in range(5)
        ]
    )
    manifest_df = store(dataset_manifest(spark, folder))
    # Simulate corruption of one document and one proof.
    tampered_docs_df = read_table(spark, folder, "documents").withColumn(
        "source", expr("IF(doc_id = 1, '', source)")
    )
    forged_manifest_df = manifest_df.withColumn(
        "proof", expr("IF(doc_id = 2, reverse(proof), proof)")
    )
    assert_rows_equal(
        verify_documents(
            tampered_docs_df, forged_manifest_df, manifest_df.first().root
        ),
        [(n, n not in (1, 2)) for n in range(5)],
    )
