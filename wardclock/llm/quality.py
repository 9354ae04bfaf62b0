"""Line-level and document-level quality filtering using only built-in Spark functions, with no shuffle.

Navigation and boilerplate appear in both high- and low-quality documents, so failing lines are removed first and a
document is rejected if that removes too much of its text. Documents that are too short or too repetitive always fail.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Legal and website boilerplate phrases, followed by standalone navigation link labels, in English, German, French and
# Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "released under",
    "general public license",
    "creative commons",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "follow us on",
    "powered by",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "mentions légales",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "aviso legal",
    "utiliza cookies",
)
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share this",
    "startseite",
    "weiterlesen",
    "nach oben",
    "anmelden",
    "impressum",
    "accueil",
    "lire la suite",
    "haut de page",
    "se connecter",
    "inicio",
    "leer más",
    "volver arriba",
    "iniciar sesión",
)

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["')\]»”’]*+(?:\s|$)|[。！？।؟]|[:;,]\s*+$"""
_PUNCTUATION_RUN = r"[\p{P}\p{S}]{2,}"
_MENU_SEPARATOR = r"[|•·›]| [>/] "
_MAX_WRAPPED_LINES = 6
_REPEAT_WINDOW = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. The last two fields bound the line length of hard-wrapped prose."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_mark_run_share: float = 0.15
    max_menu_entry_words: int = 4
    max_notice_chars: int = 200
    min_wrapped_chars: int = 30
    max_wrapped_chars: int = 130


def assess_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and ``kept`` flag."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        assess_quality(documents.select("doc_id", "text"))
        .select("doc_id", "quality.*")
        .drop("clean_text")
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``quality`` struct with each document's metrics, cleaned text and pass/fail result.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by a repeated trigram) are computed on the raw text. Words are delimited by
      ASCII whitespace.
    * ``base_failed`` is true if the document has too few words or too much repetition.
    * ``n_boilerplate_lines``, ``n_navigation_lines`` and ``n_punctuation_lines`` count removed lines by the first rule
      they fail. ``clean_text`` is the remaining text, and ``lost_share`` is the fraction of characters removed.
    * ``kept`` is true if the document passes the filter. Values equal to a threshold pass.

    Null or empty text has zero counts and fails; long text is evaluated in full. Rows are processed independently, so
    null IDs, duplicates and empty inputs need no special handling. An existing ``quality`` column is overwritten; all
    other columns are preserved.
    """
    with_quality = F.col("row").withField("quality", F.col("quality"))
    return (
        _compute_quality(documents, rules)
        .select(with_quality.alias("row"))
        .select("row.*")
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns and the cleaned text in ``text``."""
    cleaned = F.col("row").withField("text", F.col("quality.clean_text"))
    return (
        _compute_quality(documents, rules)
        .filter(F.col("quality.kept"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def first_failed_rule(
    line: Column, rules: QualityRules = QualityRules(), is_wrapped: Column | None = None
) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes. Blank lines always pass.

    A line must contain a sentence ending, unless ``is_wrapped`` indicates that the sentence continues on later lines.
    """
    pattern = "|".join(rf"\Q{phrase}\E" for phrase in BOILERPLATE_PHRASES)
    is_boilerplate = (F.length(line) <= rules.max_notice_chars) & F.lower(line).rlike(
        rf"(?<![a-z])(?:{pattern})"
    )

    is_link = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    is_menu = (n_items >= 3) & (
        F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))
        <= n_items * rules.max_menu_entry_words
    )

    n_run_chars = F.length(line) - F.length(
        F.regexp_replace(line, _PUNCTUATION_RUN, "")
    )
    is_noise = (F.regexp_count(line, F.lit(_PUNCTUATION_RUN)) >= 3) & (
        n_run_chars > F.length(line) * rules.max_mark_run_share
    )
    lacks_sentence_end = ~line.endswith(".") & ~line.rlike(_SENTENCE_END)
    if is_wrapped is not None:
        lacks_sentence_end &= ~is_wrapped
    return (
        F.when(~line.rlike(r"\S"), F.lit(None))
        .when(is_boilerplate, "boilerplate")
        .when(is_link | is_menu, "navigation")
        .when(lacks_sentence_end | is_noise, "punctuation")
    )


def _compute_quality(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``quality`` struct, nesting the input columns in a ``row`` struct to avoid name collisions."""

    def is_wrapped(index: Column, lookahead: int = _MAX_WRAPPED_LINES) -> Column:
        has_wrap_width = F.length(F.get("raw_lines", index)).between(
            rules.min_wrapped_chars, rules.max_wrapped_chars
        )
        ends_next_line = F.get("raw_lines", index + 1).rlike(_SENTENCE_END)
        return has_wrap_width & (
            ends_next_line | is_wrapped(index + 1, lookahead - 1)
            if lookahead > 1
            else ends_next_line
        )

    def classify_line(line: Column, index: Column) -> Column:
        return F.struct(
            line.alias("text"),
            first_failed_rule(line, rules, is_wrapped(index).eqNullSafe(True)).alias(
                "rule"
            ),
        )

    def count_failed_lines(rule: str) -> Column:
        return (
            F.size(F.filter("lines", lambda line: line["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    parsed = (
        documents.select(
            F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        .transform(_count_repeated_words)
        .withColumn("raw_lines", F.split("text", "\n"))
        .withColumn("lines", F.transform("raw_lines", classify_line))
        .withColumn(
            "worded_lines", F.filter("lines.text", lambda line: line.rlike(r"\S"))
        )
        .withColumn(
            "clean_text",
            F.array_join(
                F.filter("lines", lambda line: line["rule"].isNull())["text"], "\n"
            ),
        )
    )
    n_words = F.size("words").cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost_share = (F.length("text") - F.length("clean_text")) / F.greatest(
        F.length("text"), F.lit(1)
    )
    quality = F.struct(
        n_words.alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("worded_lines") - F.size(F.array_distinct("worded_lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *map(count_failed_lines, LINE_RULES),
        lost_share.alias("lost_share"),
        "clean_text",
    )
    # Emit the struct through explode so it is computed once. Otherwise a downstream filter would recompute every step.
    return parsed.select("row", F.explode(F.array(quality)).alias("quality"))


def _count_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that occurs more than once.

    Duplicates are found by sorting, which scales to long texts. Each n-gram's hash (high bits) and position (low bits)
    are packed into a long, which sorts quickly and rules out most n-grams. The remaining candidates are sorted by text
    to make the count exact. Trailing n-grams are truncated, so they never match another.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(_REPEAT_WINDOW)]

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicates(sorted_col: str, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(F.get(sorted_col, index - 1))) | (
                key(value) == key(F.get(sorted_col, index + 1))
            )

        return F.filter(sorted_col, is_duplicate)

    packed_hashes = F.transform(
        "words",
        lambda _, i: F.xxhash64(*get_ngram(i)).bitwiseAND(~position_mask).bitwiseOR(i),
    )
    candidates = F.transform(
        find_duplicates("codes", lambda packed: F.shiftright(packed, _POSITION_BITS)),
        decode_ngram,
    )
    starts = find_duplicates("suspects", lambda candidate: candidate["text"])["start"]
    # To avoid double-counting overlaps, each repeated n-gram counts the words up to the next one, capped at its length.
    word_counts = F.transform(
        "starts",
        lambda start, i: F.least(F.get("starts", i + 1) - start, F.lit(_REPEAT_WINDOW)),
    )
    return (
        texts.withColumn("codes", F.sort_array(packed_hashes))
        .withColumn("suspects", F.sort_array(candidates))
        .withColumn("starts", F.sort_array(starts))
        .withColumn(
            "n_repeat_words",
            F.aggregate(word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x),
        )
        .drop("codes", "suspects", "starts")
    )
