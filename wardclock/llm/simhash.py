"""Near-duplicate detection using SimHash and deletion-variant signatures (Zhang et al., "HmSearch", 2013).

1. Compute a 64-bit fingerprint for each text. Deduplicate the fingerprints so that exact duplicates add no more work.
2. Split each fingerprint into k // 2 + 1 segments. Two fingerprints within Hamming distance k must have a segment that
   differs in at most one bit, so each segment is indexed once per bit, with that bit as a wildcard. Matching signatures
   give candidate pairs, which are verified against the full distance. There are no false negatives.
3. Contract the resulting edges into connected components, and label each document with its component's smallest id.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardclock.llm.arrays import slice_by_size
from wardclock.operators.joins import fits_in_broadcast
from wardclock.storage.workspace import new_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 17

# Salt buckets for joining a duplicate group to its canonical row, so that no single task holds the whole group.
_NUM_SALTS = 1024

# Sentinel that sorts documents with a null id last.
_MAX_ID = 2**63 - 1


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, including the document's own, and is null only if every id in the component is null.

    Long text is not truncated. Null, empty and blank texts have a fingerprint of zero, which is matched like any other.
    Duplicate input rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _store_fingerprints(documents, shingle_words)
    salted = fingerprints.withColumn(
        "salt",
        F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), _NUM_SALTS),
    )
    canonical = (
        salted.select("fingerprint", "salt")
        .distinct()
        .join(_select_canonical_rows(fingerprints, max_distance), "fingerprint")
    )
    component_id = F.nullif(F.col("keeper.id_rank"), F.lit(_MAX_ID)).alias(
        "component_id"
    )
    return salted.join(canonical, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the text, then
    arbitrarily. The texts are shuffled only once, by id, so a large group does not become a hot key.
    """
    canonical = _select_canonical_rows(
        _store_fingerprints(documents, shingle_words), max_distance
    )
    canonical_keys = canonical.filter(F.col("keeper") == F.col("earliest")).select(
        "keeper.*"
    )
    deduped = _with_row_keys(documents).dropDuplicates(canonical_keys.columns)
    return deduped.join(canonical_keys, canonical_keys.columns).select("row.*")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of UTF-8 ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _with_row_keys(documents: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid column name collisions, and add its two sort keys."""
    return documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id_rank"),
        F.xxhash64("text").alias("text_hash"),
    )


def _store_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Scan the texts once and materialize a narrow fingerprint table for all downstream steps."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            compute_simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    spark = documents.sparkSession
    fingerprints = _with_row_keys(documents).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "id_rank",
        "text_hash",
        simhash(F.col("row.text").cast("string")).alias("fingerprint"),
    )
    path = new_folder(spark, "fingerprints")
    fingerprints.write.parquet(path)
    return spark.read.parquet(path)


def _select_canonical_rows(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the keys of its ``earliest`` row and of its group's canonical row (``keeper``)."""
    spark = fingerprints.sparkSession
    work_dir = new_folder(spark, "near-duplicates")
    earliest = F.min(F.struct("id_rank", "text_hash")).alias("earliest")
    fingerprints.groupBy("fingerprint").agg(earliest).write.parquet(
        f"{work_dir}/distinct"
    )
    deduped = spark.read.parquet(f"{work_dir}/distinct")

    components = connected_components(
        find_near_duplicate_edges(deduped, max_distance)
    ).toDF("fingerprint", "leader")
    deduped.join(components, "fingerprint").write.parquet(f"{work_dir}/linked")
    members = spark.read.parquet(f"{work_dir}/linked").withColumn(
        "salt", F.pmod(F.xxhash64("fingerprint"), _NUM_SALTS)
    )

    # Pre-aggregate so that each window partition holds at most one row per salt.
    canonical = (
        members.groupBy("leader", "salt")
        .agg(F.min("earliest").alias("earliest"))
        .select(
            "leader",
            "salt",
            F.min("earliest").over(Window.partitionBy("leader")).alias("keeper"),
        )
    )
    canonical_lookup = members.join(canonical, ["leader", "salt"]).select(
        "fingerprint", "keeper"
    )
    return deduped.join(canonical_lookup, "fingerprint", "left").withColumn(
        "keeper", F.coalesce("keeper", "earliest")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = 32,
    tile_size: int = 8192,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all distinct fingerprint pairs within ``max_distance``.

    Signatures whose segment values each have at most ``skew_threshold`` fingerprints use a self-join. Skewed
    signatures, caused by large near-duplicate groups or a very large corpus, would produce too many pairs. Their
    fingerprints are hash-partitioned into tiles of about ``tile_size``, and each pair of tiles is verified
    independently to produce a spanning forest.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    n_segments = max(max_distance // 2 + 1, 2)
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]
    segment_structs = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(end - 1).alias("high"),
            F.shiftrightunsigned("fingerprint", low)
            .bitwiseAND((1 << end - low) - 1)
            .alias("segment"),
        )
        for low, end in pairwise(bounds)
    ]
    segments = fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))

    def explode_variants(df: DataFrame) -> DataFrame:
        """Return one row per segment bit, whose ``signature`` is the segment with that ``wildcard`` bit set."""
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("wildcard") - F.col("low")
        )
        exploded = df.withColumn("wildcard", F.explode(F.sequence("low", "high")))
        return exploded.withColumn("signature", F.col("segment").bitwiseOR(mask))

    keys = ["wildcard", "signature"]
    path = new_folder(spark, "crowded-signatures")
    skewed_segments = (
        segments.groupBy("low", "high", "segment")
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    explode_variants(skewed_segments).groupBy(keys).agg(
        F.ceil(F.sum("count") / tile_size).alias("tiles")
    ).write.parquet(path)
    skewed = spark.read.parquet(path)
    index = explode_variants(segments).join(
        F.broadcast(skewed) if fits_in_broadcast(skewed) else skewed, keys, "left"
    )

    non_skewed = (
        index.filter(F.col("tiles").isNull()).select(*keys, "fingerprint").hint("merge")
    )
    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    # Identical segments match on every wildcard, so keep only the first match to avoid duplicate pairs.
    is_first_match = F.col("wildcard").isin(bounds) | (
        F.getbit(differing_bits, "wildcard") == 1
    )
    edges = (
        non_skewed.toDF(*keys, "a")
        .join(non_skewed.toDF(*keys, "b"), keys)
        .filter(
            (F.col("a") < F.col("b"))
            & (F.bit_count(differing_bits) <= max_distance)
            & is_first_match
        )
        .select("a", "b")
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _EDGE_BATCH_SIZE
            ):
                tiles = (
                    np.sort(members.values.to_numpy().view(np.uint64))
                    for members in batch["members"][rows]
                )
                forest = [
                    edge
                    for members in tiles
                    for edge in _spanning_forest(members, max_distance)
                ]
                a, b = np.array(forest, np.uint64).reshape(-1, 2).view(np.int64).T
                yield pa.record_batch({"a": a, "b": b})

    skewed_edges = (
        index.filter(F.col("tiles").isNotNull())
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy(*keys, F.least("tile", "other_tile"), F.greatest("tile", "other_tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(verify_tiles, "a long, b long")
    )
    return edges.union(skewed_edges)


def _spanning_forest(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Yield edges from each component's first fingerprint to the rest, excluding visited ones from later searches."""
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = np.bitwise_count(unvisited ^ frontier.pop()) <= max_distance
            if is_neighbour.any():
                neighbours = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                frontier.extend(neighbours)
                yield from zip(repeat(root), neighbours)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (long columns ``a`` and ``b``) with the ``leader`` of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the node with
    the smallest hash among itself and its neighbours. This shrinks any graph, including long chains, by a constant
    factor in expectation and never adds edges. Each iteration is materialized to truncate the lineage, so losing an
    executor costs only one iteration.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    a = F.col("a")
    b = F.col("b")
    work_dir = new_folder(spark, "components")
    leader_tables = []
    while True:
        edges_path = f"{work_dir}/links-{len(leader_tables)}"
        leaders_path = f"{work_dir}/leaders-{len(leader_tables)}"
        normalized_edges = edges.filter(a != b).select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        )
        normalized_edges.distinct().write.parquet(edges_path)
        edges = spark.read.schema("a long, b long").parquet(edges_path)
        if edges.isEmpty():
            break

        seed = F.lit(len(leader_tables))
        candidate = F.when(F.xxhash64(seed, a) < F.xxhash64(seed, b), a).otherwise(b)
        candidates = edges.select(
            F.explode(F.array(a, b)).alias("node"), candidate.alias("leader")
        )
        min_hash_leader = F.min_by("leader", F.xxhash64(seed, "leader")).alias("leader")
        candidates.groupBy("node").agg(min_hash_leader).write.parquet(leaders_path)
        leaders = spark.read.schema("node long, leader long").parquet(leaders_path)
        leader_tables.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    components = leader_tables.pop() if leader_tables else edges.toDF("node", "leader")
    for leaders in reversed(leader_tables):
        joined = leaders.join(components.toDF("leader", "final"), "leader", "left")
        components = joined.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return components
