"""Compare the manifest with pure-Python Merkle trees. All rows and modifications are synthetic test data."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_conflicting_columns, sort_rows
from wardclock.llm.manifest import proof_digest, verify_documents, write_manifest

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, span = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(documents, arity=2):
    """Yield (row, leaf digest, subroot, root, proof) for each document."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        documents,
        key=lambda row: (row[0] is not None, row[0], reference_leaf_digest(row)),
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        reference_merkle_tree(
            [reference_leaf_digest(row) for row in rows_by_lang[lang]], arity
        )
        for lang in langs
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for lang, (subroot, proofs), subroot_proof in zip(
        langs, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(rows_by_lang[lang], proofs, strict=True):
            yield row, reference_leaf_digest(row), subroot, root, proof + subroot_proof


def assert_matches_reference(manifest_df, documents, arity=2):
    entries_df = manifest_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
    )
    expected = [
        (row[0], *digests, sha256_hex(*sum(proof, ())))
        for row, *digests, proof in reference_manifest(documents, arity)
    ]
    assert collect_sorted_rows(entries_df) == sort_rows(expected)


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_matches_reference_across_tree_shapes_edge_cases_and_partitions(
    spark, tmp_path, arity
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lang_counts = {"en": 37, "": 1, "de": 2, "Ａ": 3, "\U0001d400": 4, "é": 9}
    documents = [
        (n * 7 % 50, "web", lang, n, f"{lang} {n}")
        for lang, count in lang_counts.items()
        for n in range(count)
    ]
    documents += [
        (doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    documents_df = with_conflicting_columns(
        frame(session, DOCUMENT_SCHEMA, documents)
    ).withColumns({"tree": F.lit(1), "index": F.lit(1)})
    manifest_df = write_manifest(
        documents_df.repartition(5), f"{tmp_path}/manifest", arity=arity
    )
    assert_matches_reference(manifest_df, documents, arity)
    assert collect_sorted_rows(
        verify_documents(documents_df, manifest_df).select("verified")
    ) == [(True,)] * len(documents)


def test_verification_fails_for_modified_missing_or_added_rows_and_forged_proofs(
    spark, tmp_path
):
    documents = [(n, "web", "en", 4, "text") for n in range(4)]
    manifest_df = write_manifest(
        frame(spark, DOCUMENT_SCHEMA, documents), f"{tmp_path}/manifest"
    )
    forged_manifest_df = manifest_df.withColumn(
        "proof",
        F.when(manifest_df.doc_id == 3, F.reverse("proof")).otherwise(
            manifest_df.proof
        ),
    )
    tampered_rows = [
        documents[0],
        (1, "we", "ben", 4, "text"),
        documents[3],
        (4, "web", "en", 4, "text"),
    ]
    result_df = verify_documents(
        frame(spark, DOCUMENT_SCHEMA, tampered_rows), forged_manifest_df
    )
    assert collect_sorted_rows(
        result_df.select(
            "doc_id",
            result_df.leaf.isNotNull(),
            result_df.folded_root.isNotNull(),
            "verified",
        )
    ) == [
        (0, True, True, True),
        (1, True, True, False),
        (2, True, False, False),
        (3, True, True, False),
        (4, False, False, False),
    ]


def test_manifest_rebuilt_from_tampered_rows_fails_against_trusted_root(
    spark, tmp_path
):
    documents = [(n, "web", "en", 4, "text") for n in range(2)]
    tampered_df = frame(
        spark, DOCUMENT_SCHEMA, [documents[0], (1, "web", "en", 4, "fake")]
    )
    forged_manifest_df = write_manifest(tampered_df, f"{tmp_path}/forged")
    *_, root, _ = next(reference_manifest(documents))

    def verify_against_root(trusted_root):
        return collect_sorted_rows(
            verify_documents(
                tampered_df, forged_manifest_df, trusted_root=trusted_root
            ).select("verified")
        )

    assert verify_against_root(root) == [(False,), (False,)]
    assert verify_against_root(forged_manifest_df.first().root.upper()) == [
        (True,),
        (True,),
    ]


def test_single_leaf_is_root_and_empty_corpus_has_no_entries(spark, tmp_path):
    documents = [(1, None, None, None, "")]
    assert_matches_reference(
        write_manifest(frame(spark, DOCUMENT_SCHEMA, documents), f"{tmp_path}/one"),
        documents,
    )
    empty_df = frame(spark, DOCUMENT_SCHEMA, [])
    assert (
        verify_documents(
            empty_df, write_manifest(empty_df, f"{tmp_path}/none")
        ).collect()
        == []
    )
