"""Fuzzy matching of strings within edit distance two, and connected components over the matches.

Two such strings can both be written as ``head x middle y tail`` with the same three segments, where ``x`` and ``y`` are
at most one character each. Candidates therefore come from an equi-join on those segments. Strings that match on them
are always within two edits, so a common prefix does not generate dissimilar pairs.

Enumerating every split is quadratic in the string length. However, the first difference can only occur where a string's
prefix diverges from another string's, and the last where its suffix does, so only those branch points are tried.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardclock.operators.joins import join_lookup
from wardclock.storage.workspace import stored

MAX_EDITS = 2


def find_similar_pairs(texts: DataFrame, characters_per_edit: int) -> DataFrame:
    """Return all pairs of distinct, similar ``text`` values, with ``text`` < ``other``, and their edit ``distance``.

    Uses Levenshtein distance over code points. A match allows one edit per ``characters_per_edit`` characters of the
    longer string, up to ``MAX_EDITS``. Nulls and duplicates are ignored.
    """
    length = F.length("text")
    distinct_texts = stored(
        texts.select("text").filter(length + 1 >= characters_per_edit).distinct(),
        "texts",
    )

    head_len = F.col("head")
    tail_len = F.col("tail")
    first_gap = F.col("first_gap")
    last_gap = F.col("last_gap")
    middle_len = length - head_len - first_gap - last_gap - tail_len
    # When two strings differ only by deletions, their common prefix and suffix may overlap. The tail then starts
    # immediately after the gap rather than at a branch point.
    tail_lengths = F.array_union(
        "tails", F.sequence(length - head_len - MAX_EDITS, length - head_len)
    )
    allows_two_edits = length + MAX_EDITS >= MAX_EDITS * characters_per_edit
    parts = (
        F.left("text", head_len),
        F.substr("text", head_len + first_gap + 1, middle_len),
        F.right("text", tail_len),
    )
    signatures = (
        distinct_texts.withColumn("id", F.xxhash64("text"))
        .join(_find_branch_points(distinct_texts), "id")
        .withColumn("head", F.explode("heads"))
        .withColumn("tail", F.explode(tail_lengths))
        .withColumn("first_gap", F.explode(F.lit([0, 1])))
        .withColumn("last_gap", F.explode(F.lit([0, 1])))
        .filter(
            (tail_len >= 0)
            & (middle_len >= 0)
            & (allows_two_edits | (middle_len + last_gap == 0))
        )
        .select(F.xxhash64(head_len, tail_len, *parts).alias("parts"), "text")
        .distinct()
    )
    signatures = stored(signatures, "cuts")
    distance = F.col("distance")
    max_length = F.greatest(length, F.length("other"))
    return (
        signatures.join(signatures.toDF("parts", "other").hint("merge"), "parts")
        .filter(F.col("text") < F.col("other"))
        .select("text", "other")
        .distinct()
        .withColumn("distance", F.levenshtein("text", "other", MAX_EDITS))
        .filter((distance > 0) & (distance * characters_per_edit <= max_length))
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return the prefix (``heads``) and suffix (``tails``) lengths at which strings diverge, per string hash ``id``."""
    position = F.col("place")
    is_reversed = F.col("backwards")
    prefixes = (
        texts.select(
            F.xxhash64("text").alias("id"),
            "text",
            F.explode(F.lit([False, True])).alias("backwards"),
        )
        .withColumn(
            "text", F.when(is_reversed, F.reverse("text")).otherwise(F.col("text"))
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn("path", F.xxhash64(is_reversed, F.left("text", position)))
        .withColumn("next", F.xxhash64(F.substr("text", position + 1, F.lit(1))))
        .drop("text")
    )
    branches = (
        prefixes.groupBy("path")
        .agg((F.min("next") != F.max("next")).alias("is_fork"))
        .filter(F.col("is_fork"))
    )

    def agg_lengths(condition: Column) -> Column:
        return F.collect_list(F.when(condition, position))

    matched = join_lookup(prefixes, stored(branches, "forks"), ["path"], "id")
    return matched.groupBy("id").agg(
        agg_lengths(~is_reversed).alias("heads"),
        agg_lengths(is_reversed).alias("tails"),
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. Alternating large-star and small-star steps attach nodes to their smallest
    neighbours until only stars remain, which takes few iterations even for long chains (Kiveris et al., 2014).
    """
    node, root = F.col("node"), F.col("root")
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    while True:
        edges = stored(edges.filter(node != root).distinct(), "edges")
        symmetric_edges = edges.union(edges.select("root", "node"))
        degrees = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        if degrees.filter((F.col("lowest") < node) & (F.col("degree") > 1)).isEmpty():
            return edges
        min_neighbours = stored(
            degrees.select("node", F.least("node", "lowest").alias("lowest")), "lowest"
        )
        larger_neighbours = join_lookup(
            symmetric_edges.filter(root > node), min_neighbours, ["node"], "root"
        )
        large_star_edges = larger_neighbours.select("root", "lowest").toDF(
            *edges.columns
        )
        edges = (
            large_star_edges.join(
                large_star_edges.groupBy("node").agg(F.min("root").alias("lowest")),
                "node",
            )
            .select(F.explode(F.array("node", "root")), "lowest")
            .toDF(*edges.columns)
        )
