"""Merkle manifest: a root digest that identifies a whole corpus, plus a short inclusion proof for each row.

The rows of each group, such as a language, are the leaves of one tree, and the roots of those trees are the leaves of
a top-level tree. Everything is built with joins and runs in the JVM:

1. Rows are hashed before any shuffle. The digests are sorted globally and indexed within their groups.
2. Bottom-up, each level is self-joined on the sibling index, which is derived from the node's own index. The first
   node of each sibling group then emits the parent.
3. Top-down, each node inherits its parent's proof and adds its siblings.

Joins between nodes have at most ``arity`` rows per join key, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.storage.workspace import new_folder, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<left: binary, right: binary>>"

# Materialize the proofs at this level interval to limit plan size and recomputation after an executor is lost.
_LEVELS_PER_BATCH = 4


def build_corpus_manifest(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the manifest for the documents in ``corpus_dir``, with one tree per language."""
    return write_manifest(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        output_dir or new_folder(spark, "manifest"),
    )


def write_manifest(
    documents: DataFrame,
    output_dir: str,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    arity: int = 2,
) -> DataFrame:
    """Write the manifest to the new directory ``output_dir`` and read it back. It has one entry per input row:

    * ``doc_id``, ``group`` (``group_col`` as a string), and the row's ``index`` in that group, by ascending id.
    * ``leaf``, ``subroot`` and ``root``: the digests of the row's ``fields``, of its group and of the corpus.
    * ``proof``: the bytes of the ``left`` and ``right`` siblings at each level, from the leaf to the root.

    A parent is the SHA-256 of up to ``arity`` consecutive hex-encoded digests; a level's last sibling group may be
    smaller, even a single node. The root of a single-leaf tree is that leaf. Groups are sorted in byte order.

    Null and empty fields hash differently, and long texts are hashed in full. Null ids and groups sort first. Rows with
    equal ids are ordered by digest, and duplicate rows get separate leaves, so the root does not depend on row order.
    Other columns are ignored, and empty input produces no entries.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    # Wrap the group in a struct to make it a null-safe join key.
    tree_key = F.struct(F.col(group_col).cast("string").alias("name"))
    leaves = documents.select(
        tree_key.alias("tree"), "doc_id", F.unhex(leaf_digest(fields)).alias("digest")
    )
    leaves = _with_node_index(stored(leaves, "leaves"), ["doc_id", "digest"])
    levels, subroots = _build_tree_levels(leaves, arity)

    subtree = F.struct("tree", "height", F.col("digest").alias("subroot")).alias(
        "subtree"
    )
    groups = _with_node_index(
        subroots.select(F.lit(0).alias("tree"), subtree, "digest"), ["subtree"]
    )
    top_levels, root = _build_tree_levels(groups, arity)
    root_with_proof = root.withColumnRenamed("digest", "root").withColumn(
        "proof", F.array().cast(_PROOF_TYPE)
    )
    group_proofs = _build_proofs(groups, top_levels, root_with_proof, arity).select(
        "subtree.*", "root", "proof"
    )

    entries = _build_proofs(
        leaves, levels, stored(group_proofs, "groups"), arity
    ).select(
        "doc_id",
        F.col("tree.name").alias("group"),
        "index",
        _hex("digest").alias("leaf"),
        _hex("subroot").alias("subroot"),
        _hex("root").alias("root"),
        "proof",
    )
    entries.write.parquet(output_dir)
    return documents.sparkSession.read.schema(entries.schema).parquet(output_dir)


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify a copy of the corpus against its manifest, returning each entry with ``folded_root`` and ``verified``.

    ``folded_root`` is recomputed from the entry's proof and the current row, so ``verified`` is false if either has
    changed. Modified rows are matched by id; if several share an id, the one with the smallest digest is used. A deleted
    row has a null ``folded_root``. A row that matches no entry is returned with a null ``leaf`` and fails verification.
    Row order, duplicate rows and other columns do not affect the result.

    Anyone who can modify the rows may also be able to regenerate the manifest. Pass an independently obtained
    ``trusted_root``, in hex, to accept only rows whose recomputed root matches it.
    """
    expected_root = (
        F.col("root") if trusted_root is None else F.lit(trusted_root.lower())
    )
    current_leaves = stored(
        documents.select("doc_id", leaf_digest(fields).alias("leaf")).distinct(),
        "leaves",
    )
    unmatched = (
        current_leaves.join(manifest.select("leaf").distinct(), "leaf", "left_anti")
        .groupBy(F.struct("doc_id").alias("id"))
        .agg(F.min("leaf").alias("new_leaf"))
    )
    entries = manifest.select(F.struct("doc_id").alias("id"), "group", "index", "leaf")
    # Give each row without an entry its own join key, to avoid skew when many rows were added.
    entry_key = F.struct(
        "group",
        F.coalesce("index", F.xxhash64("id").bitwiseOR(-(2**63))).alias("index"),
    ).alias("entry")
    changes = (
        entries.join(current_leaves, "leaf", "left_anti")
        .join(unmatched, "id", "full")
        .select(entry_key, "id", "new_leaf")
    )

    leaf = F.when(F.col("id").isNull(), F.col("leaf")).otherwise(F.col("new_leaf"))
    return (
        manifest.withColumn("entry", F.struct("group", "index"))
        .join(changes, "entry", "full")
        .withColumns(
            {
                "doc_id": F.coalesce("doc_id", "id.doc_id"),
                "folded_root": compute_root_from_proof(leaf, F.col("proof")),
            }
        )
        .withColumn(
            "verified", (F.col("folded_root") == expected_root).eqNullSafe(True)
        )
        .select(*manifest.columns, "folded_root", "verified")
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's hex SHA-256. Each field is prefixed with its byte length, so the encoding is unambiguous."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the hex root digest from a hex ``leaf`` digest and its ``proof``."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return F.sha2(
            F.concat(_hex(siblings["left"]), digest, _hex(siblings["right"])), 256
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's hex-encoded siblings, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(
                proof, lambda step: _hex(F.concat(step["left"], step["right"]))
            ),
            "",
        ),
        256,
    )


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _with_node_index(nodes: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add each node's ``index`` within its ``tree``, and the tree's node count as ``width``.

    Nodes are range-partitioned and counted per partition, so the per-tree window processes only those counts.
    """
    sorted_nodes = nodes.orderBy("tree", *sort_cols).withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    sorted_nodes = stored(sorted_nodes, "sorted")
    tree_window = Window.partitionBy("tree")
    offset = F.sum("size").over(tree_window.orderBy("part")) - F.col("size")
    shifts = (
        sorted_nodes.groupBy("tree", "part")
        .agg(F.count("*").alias("size"), F.min("place").alias("first"))
        .select(
            "tree",
            "part",
            (offset - F.col("first")).alias("shift"),
            F.sum("size").over(tree_window).alias("width"),
        )
    )
    index = (F.col("place") + F.col("shift")).alias("index")
    return sorted_nodes.join(stored(shifts, "shifts"), ["tree", "part"]).select(
        *nodes.columns, index, "width"
    )


def _build_tree_levels(
    leaves: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized non-root levels of all trees, bottom first, and the roots with their ``height``."""
    nodes = leaves
    levels = []
    is_root = F.col("width") == 1
    roots = nodes.filter(is_root).select("tree", F.lit(0).alias("height"), "digest")
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    while arity ** len(levels) < max_width:
        levels.append(stored(_with_siblings(nodes.filter(~is_root), arity), "level"))
        first_children = levels[-1].filter(F.col("index") % arity == 0)
        nodes = first_children.select(
            "tree",
            _int_divide(F.col("index"), arity).alias("index"),
            _int_divide(F.col("width") + (arity - 1), arity).alias("width"),
            F.unhex(F.sha2(_hex(F.concat("digest", "siblings.right")), 256)).alias(
                "digest"
            ),
        )
        roots = roots.union(
            nodes.filter(is_root).select("tree", F.lit(len(levels)), "digest")
        )
    return levels, roots


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``siblings`` to each node of a level: the digests to its ``left`` and ``right`` under the same parent."""
    index = F.col("index")
    joined = nodes
    left = []
    right = []
    slot = index % arity
    for shift in range(1, arity):
        # Key each digest by the index of the node `shift` slots earlier, wrapping around within the sibling group.
        target_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + F.pmod(slot - shift, F.lit(arity))
        )
        sibling_digests = nodes.select(
            "tree",
            target_index.alias("index"),
            F.col("digest").alias(f"sibling_{shift}"),
        )
        joined = joined.join(sibling_digests, ["tree", "index"], "left")
        left.append(
            F.coalesce(
                F.when(slot + shift >= arity, F.col(f"sibling_{shift}")), F.lit(b"")
            )
        )
        right.append(
            F.coalesce(
                F.when(slot + shift < arity, F.col(f"sibling_{shift}")), F.lit(b"")
            )
        )
    siblings = F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))
    return joined.select(*nodes.columns, siblings.alias("siblings"))


def _build_proofs(
    leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Propagate the columns of ``roots`` down to each tree's ``leaves``, extending ``proof`` at every level."""
    inherited_cols = roots.drop("tree", "height").columns
    proofs = None
    for height, level in reversed(list(enumerate(levels, start=1))):
        parents = roots.filter(F.col("height") == height).select(
            "tree", F.lit(0).alias("parent"), *inherited_cols
        )
        if proofs is not None:
            parents = parents.unionByName(
                proofs.select("tree", F.col("index").alias("parent"), *inherited_cols)
            )
        children = level.withColumn("parent", _int_divide(F.col("index"), arity))
        # Spark underestimates the size of the proofs; the merge hint prevents it from broadcasting them.
        proofs = children.join(parents.hint("merge"), ["tree", "parent"])
        proofs = proofs.withColumn("proof", F.array_prepend("proof", F.col("siblings")))
        if height % _LEVELS_PER_BATCH == 0:
            proofs = stored(proofs.select("tree", "index", *inherited_cols), "proofs")
    columns = [*leaves.columns, *inherited_cols]
    single_leaf_trees = (
        leaves.filter(F.col("width") == 1).join(roots, "tree").select(columns)
    )
    return (
        single_leaf_trees
        if proofs is None
        else proofs.select(columns).union(single_leaf_trees)
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
