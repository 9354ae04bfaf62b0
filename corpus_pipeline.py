"""Turn raw documents into training sequences: toxicity filter, deduplication, decontamination, PII redaction, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the ``labels`` and ``benchmark``
tables. All stages except the last preserve their input columns, regardless of name. Every stage processes text without
truncation, treats null text as empty, accepts null and duplicate ids, and returns an empty result for empty input.

    spark-submit --py-files wardclock.zip corpus_pipeline.py CORPUS OUTPUT
"""

import os
from argparse import ArgumentParser
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.llm import decontamination, packing, pii, simhash, toxicity
from wardclock.storage.workspace import new_folder, work_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop documents that score at or above the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~toxicity.is_held_out()))
    return toxicity.drop_toxic(docs, model, toxicity.THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Identical rows are deduplicated too."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags without dropping any rows.

    An int or bigint ``n_chars`` is recomputed from the redacted text (0 for null text). Other types are left unchanged.
    """
    redacted = pii.redact_personal_data(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(n_chars_type)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and split it into sequences whose lengths are powers of two."""
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_documents(
        docs, tokenizer_path, packing.END_ID, packing.MAX_LENGTH
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes to the new folder ``output_dir``, and the next reads its result."""
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with work_folder(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        options.corpus,
        options.output,
    )
