"""Helpers for building small corpora. All texts are synthetic test data."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row text_key fingerprint keeper hash start length block shard offset item_id quality toxicity n_tokens
    pii_spans toxic example count id_rank text_hash words lines codes hits features prediction fold size tokens values
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words that vary with the seed."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ne",
        "ri",
        "to",
        "lu",
        "mé",
        "sa",
        "ko",
        "dü",
        "ven",
        "gal",
        "pir",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        " ".join(
            word + "." * (index % 9 == 8) for index, word in enumerate(words)
        ).rstrip(".")
        + "."
    )


# Null and empty texts; null, duplicate and extreme ids; a duplicate row; unusual characters; two very long texts.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(1, 80)),
    (5, generate_text(1, 80)),
    (5, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (-7, "Ünï 😀\0 漢字   x\r\né  <|endoftext|> İ it's ΟΔΟΣ."),
    (2**62, generate_text(4, 60_000)),
    (8, "a" * 30_000),
]


def corpus(spark: SparkSession, documents: list[Document]) -> DataFrame:
    ids, texts = ([document[n] for document in documents] for n in (0, 1))
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add a column for every name that could collide with an operator's output or intermediate columns."""
    return documents.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_stored_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort tuples in the same order as ``tests.hospitals.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
