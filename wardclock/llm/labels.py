"""Holdout split and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic third of ids held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, each with an ``example`` hash and ``label_col`` as 0 or 1.

    Sampling uses a hash of the id, so it does not depend on row order. Label rows with a null or no matching document
    are ignored, and null text is treated as empty. Rows with the same text or id are deduplicated into one example,
    which is labelled 1 if any of their labels is positive.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") > 0).cast("int")).alias(label_col))
        .filter(F.col(label_col).isNotNull())
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "example", F.xxhash64("text")
    )
    example_per_doc = labelled.groupBy("doc_id").agg(F.min("example").alias("example"))
    return (
        labelled.join(F.broadcast(example_per_doc), ["doc_id", "example"], "left_semi")
        .groupBy("example", "text")
        .agg(F.max(label_col).alias(label_col))
    )
