"""A manifest that commits to every document of a corpus through a persistent Merkle tree.

Nodes are immutable. Updating a leaf creates a new version of the tree by path copying: the leaf's ancestors are copied
and all other nodes are shared with the original (Driscoll, Sarnak, Sleator and Tarjan, 1989).

Each language's leaves are split into aligned blocks, whose roots form the next tier, and so on up to the language's
subroot. The subroots are combined in the same way, and proofs are then propagated top-down. Each task holds one block
and its path to the root, so it can compute a new version of the tree without data from other tasks.
"""

import hashlib
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    shiftright,
    when,
)

from foresift.functions import quoted
from foresift.llm.documents import document_id
from foresift.operators.ordered import row_numbers
from foresift.operators.skew import salted_join
from foresift.sources.workspace import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_SCHEMA = "array<struct<sibling: string, on_left: boolean>>"
_PROOF_TYPE = pa.list_(pa.struct({"sibling": pa.string(), "on_left": pa.bool_()}))

# One (sibling digest, sibling is on the left) pair per level, from node to root. A missing sibling has an empty digest.
Proof = Sequence[tuple[str, bool]]


@dataclass(frozen=True)
class Node:
    """A Merkle tree node with a hex digest over one or two ``children``.

    Leaves and placeholders for subtrees in other blocks have no children.
    """

    digest: str
    children: tuple["Node", ...] = ()

    @classmethod
    def over(cls, *children: "Node") -> "Node":
        """Create the parent node of ``children``."""
        return cls(
            hashlib.sha256(
                "".join(child.digest for child in children).encode()
            ).hexdigest(),
            children,
        )

    def under(self, proof: Proof) -> "Node":
        """Reconstruct the root from this node and its inclusion proof."""
        node = self
        for sibling, on_left in proof:
            sibling_nodes = [Node(sibling)] if sibling else []
            node = (
                Node.over(*sibling_nodes, node)
                if on_left
                else Node.over(node, *sibling_nodes)
            )
        return node

    def proofs(self, node_proof: Proof = ()) -> Iterator[Proof]:
        """Yield the inclusion proof of each leaf in this subtree, from left to right, given this node's proof."""
        if not self.children:
            yield node_proof
        for index, child in enumerate(self.children):
            sibling = self.children[1 - index].digest if len(self.children) == 2 else ""
            yield from child.proofs([(sibling, index == 1), *node_proof])

    def revised(self, proof: Proof, digest: str) -> list["Node"]:
        """Return the new nodes, from leaf to root, created by setting the leaf at ``proof`` to ``digest``."""
        if not proof:
            return [Node(digest)]
        index = int(proof[-1][1])
        copies = self.children[index].revised(proof[:-1], digest)
        return [
            *copies,
            Node.over(*self.children[:index], copies[-1], *self.children[index + 1 :]),
        ]


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of ``values``, each encoded as ``<byte length>:<value>``, or as ``-`` if null."""
    texts = (value.cast("string") for value in values)
    encoded = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*encoded), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a ``leaf`` and its inclusion ``proof``."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        return sha2(
            when(step.on_left, concat(step.sibling, node)).otherwise(
                concat(node, step.sibling)
            ),
            256,
        )

    return aggregate(proof, leaf, hash_with_sibling)


def _build_tier(nodes: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add each node's zero-based ``position`` within its ``tree``, and that tree's node count as ``width``."""
    numbered = row_numbers(nodes, ["tree"], order, "position", size="width")
    return store(numbered.withColumn("position", col("position") - 1))


def _group_by_block(tier: DataFrame, height: int) -> GroupedData:
    return tier.withColumn("block", shiftright("position", height)).groupBy(
        "tree", "block"
    )


def _build_block_tree(block: pa.Table, height: int) -> Node:
    """Build a block's subtree and return its root.

    A partial last block is built to the full ``height``, unless it is the tree's only block, in which case hashing
    stops as soon as one node remains.
    """
    nodes = [Node(digest) for digest in block["digest"].to_pylist()]
    for _ in range(min(height, (block["width"][0].as_py() - 1).bit_length())):
        nodes = [Node.over(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _build_tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Build all tiers bottom-up, starting with the leaves. The last tier has one node per tree."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        root = _build_block_tree(block.sort_by("position"), height)
        width = block["width"][0].as_py()
        parent_key = {"tree": block["tree"][:1], "position": block["block"][:1]}
        return pa.table(
            {
                **parent_key,
                "width": [(width - 1 >> height) + 1],
                "digest": [root.digest],
            }
        )

    tiers = [leaves]
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    for _ in range(0, max((max_width - 1).bit_length(), 1), height):
        blocks = _group_by_block(
            tiers[-1].select("tree", "position", "width", "digest"), height
        )
        parents = blocks.applyInArrow(
            compute_block_root, "tree binary, position long, width long, digest string"
        )
        tiers.append(store(parents.withColumn("revision", lit(None).cast("string"))))
    return tiers


def _with_proofs(above: DataFrame, tier: DataFrame, height: int) -> DataFrame:
    """Add ``subroot``, ``root``, ``proof`` and ``copied`` to ``tier``, using the proofs of the tier ``above``."""

    def compute_block_proofs(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        block_root = _build_block_tree(block, height)
        block_proof = [tuple(step.values()) for step in parent["proof"][0].as_py()]
        root = block_root.under(block_proof)
        proofs = list(block_root.proofs(block_proof))
        copied = [
            revision and [node.digest for node in root.revised(proof, revision)]
            for proof, revision in zip(proofs, block["revision"].to_pylist())
        ]
        proof_cols = {
            "subroot": pa.repeat(parent["subroot"][0], len(block)),
            "root": pa.repeat(root.digest, len(block)),
            "proof": pa.array(proofs, _PROOF_TYPE),
            "copied": pa.array(copied, pa.list_(pa.string())),
        }
        return pa.table(
            [*block.columns, *proof_cols.values()], [*block.column_names, *proof_cols]
        )

    parents = above.selectExpr(
        "tree AS tree", "position AS block", "subroot", "proof"
    ).groupBy("tree", "block")
    schema = f"{tier.schema.toDDL()}, block long, subroot string, root string, proof {PROOF_SCHEMA}, copied array<string>"
    return (
        _group_by_block(tier, height)
        .cogroup(parents)
        .applyInArrow(compute_block_proofs, schema)
    )


def build_merkle_manifest(
    docs: DataFrame,
    revised: Mapping[str, str] | None = None,
    fields: Sequence[str] = FIELDS,
    block_height: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf`` digest of ``fields``, language ``subroot``, ``root`` and ``proof``.

    Each language's leaves are sorted by id. Adjacent pairs of digests are hashed as hex text until one node remains,
    and an unpaired last node is hashed alone. The subroots, in byte order of language, are combined into the root in
    the same way.

    ``revised`` maps field names to the columns holding their new values. Each changed row gets its own version of the
    tree: ``copied`` lists that version's new nodes from leaf to root, and ``version_root`` is the last of them. For
    unchanged rows, ``copied`` is null and ``version_root`` equals ``root``.

    Null and empty fields hash differently, and texts are hashed byte for byte without truncation. The null language
    sorts first and null ids sort last. Every row becomes a leaf, including duplicates, and rows with the same id are
    ordered by leaf digest. Other columns are ignored. An empty input has no root and returns no rows. Each task holds
    2 ** ``block_height`` leaves, which does not affect the result.
    """
    revised = revised or {}
    if block_height < 1 or not set(revised) <= set(fields):
        raise ValueError(
            "Blocks need a height of at least 1, and only fields of the leaves can be revised."
        )
    old_cols, new_cols = (
        [col(quoted(mapping.get(name, name))) for name in fields]
        for mapping in ({}, revised)
    )
    change_flags = (
        ~col(quoted(name)).eqNullSafe(col(quoted(new_name)))
        for name, new_name in revised.items()
    )
    hashed = docs.select(
        document_id(),
        col("lang").cast("string").cast("binary").alias("tree"),
        leaf_digest(old_cols).alias("digest"),
        when(
            reduce(operator.or_, change_flags, lit(False)), leaf_digest(new_cols)
        ).alias("revision"),
    )
    *lower_tiers, subroots = _build_tiers(
        _build_tier(store(hashed), [asc_nulls_last("doc_id"), "digest", "revision"]),
        block_height,
    )
    languages = subroots.selectExpr("tree AS lang", "X'' AS tree", "digest", "revision")
    *upper_tiers, root = _build_tiers(_build_tier(languages, ["lang"]), block_height)

    propagate_proofs = partial(_with_proofs, height=block_height)
    root_proof = root.selectExpr(
        "tree", "position", "'' AS subroot", f"CAST(array() AS {PROOF_SCHEMA}) AS proof"
    )
    language_proofs = reduce(propagate_proofs, reversed(upper_tiers), root_proof)
    subroot_proofs = language_proofs.selectExpr(
        "lang AS tree", "0L AS position", "digest AS subroot", "proof"
    )
    return reduce(propagate_proofs, reversed(lower_tiers), subroot_proofs).selectExpr(
        *("doc_id", "digest AS leaf", "subroot", "root", "proof", "copied"),
        "coalesce(element_at(copied, -1), root) AS version_root",
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``verified``: whether the manifest proves its inclusion in a trusted ``root``.

    The manifest need not be trusted, and ``docs`` may be any subset of the corpus. Nulls, duplicate rows and other
    columns are handled as in :func:`build_merkle_manifest`.
    """
    valid_leaves = (
        manifest.filter(root_from_proof(col("leaf"), col("proof")) == root)
        .select("leaf")
        .distinct()
    )
    doc_leaves = store(
        docs.select(
            document_id(),
            leaf_digest([col(quoted(name)) for name in fields]).alias("leaf"),
        )
    )
    joined = salted_join(
        doc_leaves,
        store(valid_leaves.withColumn("proven", lit(True))),
        ["leaf"],
        "left",
    )
    return joined.select("doc_id", col("proven").isNotNull().alias("verified"))
