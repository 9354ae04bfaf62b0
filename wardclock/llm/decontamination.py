"""Detect benchmark items in a corpus, even with changed numbers, names and units, using only Spark built-in functions.

"Alice walks 3 miles" and "Omar walks twelve km" share the template ``<name> walks <number> <unit>``. Sliding windows
over these templates are joined by hash. Matches at the same offset form an alignment, which is valid only if its slots
are consistent: where the item repeats a value the document must repeat one too, and vice versa.

Verbatim windows contain the case-folded tokens themselves. They detect exact copies that templates miss: short items,
equations, and copies with different capitalisation.

The full corpus is prefiltered on window hashes alone, using a Bloom filter that can be broadcast even when the
benchmark cannot. Only distinct texts with a hit are aligned. Many items may share a question stem, so matching runs in
two passes to limit join fan-out:

1. Each window of a text is paired with the first item containing it. This resolves every text that contains one of
   those items.
2. The remaining texts are deduplicated by match pattern, and the items by template. They are joined only on each item's
   rarer windows, without which it cannot reach the coverage threshold.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.operators.joins import fits_in_broadcast, join_lookup
from wardclock.storage.workspace import new_folder, stored

# Vocabularies for number and unit slots, and function words that are never treated as names, even when capitalised.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    $ € £ ¥ % ° dollar dollars euro euros cent cents percent degree degrees
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()
FUNCTION_WORDS = """
    an the this that these those each every all some no he she it we you they his her its our your their there
    what which who whom whose when where why how if then so and but or because while after before
    in on at by for from of to with as is are was were do does did can could will would should has have had
""".split()

# Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

# Matches words, numbers, single characters of those scripts, and unit symbols. Other punctuation and all whitespace
# are dropped.
_TOKEN_PATTERN = (
    rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++)++|[0-9]++(?:[.,][0-9]++)*+"
    r"|[\p{L}\p{M}\p{N}\p{Sc}%°]"
)

# Token sequences shorter than this are too common to serve as a proxy for a longer verbatim window.
_MIN_BLOCK = 6

# The Bloom filter has at most 2 ** 20 blocks of 64 bits, and each window sets four bits in one block. With ten million
# windows, the false positive rate is about 5%.
_FILTER_BLOCK_BITS = 20
_FILTER_PROBES = 4


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments of at least ``window`` tokens must cover ``min_tokens`` tokens of the item, or ``min_share``
    of a shorter item. A verbatim copy of ``min_tokens`` consecutive tokens, or of an entire shorter item, always
    matches. Items shorter than a window, and windows with fewer than ``min_words`` non-slot tokens, can only match
    verbatim.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8


def find_corpus_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with substituted values."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    return find_contamination(documents, benchmark)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the number of matched benchmark items, ``n_items``, for each input row.

    Text shared by several items is attributed to the first. The result also includes the best match's ``item_id``,
    ``coverage`` and ``changed_slots`` (the number of values the document replaces). Matches are ranked by highest
    coverage, then fewest changes, then smallest id. These three columns are null for clean documents.

    ``benchmark`` must have ``item_id`` and ``text``; items are deduplicated by text, keeping the smallest id. Texts are
    searched in full, and a null or tokenless text on either side never matches. The result depends only on the text, so
    null and duplicate ids are passed through. Other columns are ignored. An empty benchmark flags no documents.
    """
    contaminated_texts = _find_contaminated_texts(documents, benchmark, rules)
    keyed_docs = documents.select("doc_id", F.sha1("text").alias("text_key"))
    return keyed_docs.join(
        (
            F.broadcast(contaminated_texts)
            if fits_in_broadcast(contaminated_texts)
            else contaminated_texts
        ),
        "text_key",
        "left",
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    contaminated_keys = _find_contaminated_texts(documents, benchmark, rules).select(
        "text_key"
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"), F.sha1("text").alias("text_key")
    )
    return keyed_docs.join(
        (
            F.broadcast(contaminated_keys)
            if fits_in_broadcast(contaminated_keys)
            else contaminated_keys
        ),
        "text_key",
        "left_anti",
    ).select("row.*")


def with_templates(texts: DataFrame) -> DataFrame:
    """Split ``text`` into ``tokens`` and add their case-folded ``values`` and ``template``.

    The template replaces each slot token with the placeholder ``<number>``, ``<unit>`` or ``<name>``.
    """

    def to_template_token(token: Column, value: Column) -> Column:
        is_name = (
            (token != value)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
            & ~value.isin(FUNCTION_WORDS)
        )
        starts_with_digit = (value < ":") & (value >= "0")
        return (
            F.when(starts_with_digit | value.isin(NUMBER_WORDS), "<number>")
            .when(value.isin(UNITS), "<unit>")
            .when(is_name, "<name>")
            .otherwise(value)
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn(
            "values", F.transform("tokens", lambda token: F.lower(F.upper(token)))
        )
        .withColumn("template", F.zip_with("tokens", "values", to_template_token))
    )


def explode_text_windows(
    texts: DataFrame, window: int, verbatim_sizes: Collection[int] = ()
) -> DataFrame:
    """Explode ``text`` into template windows of ``window`` tokens and verbatim windows of each of ``verbatim_sizes``.

    Each row has the window's ``hash``, ``start``, ``size``, ``is_verbatim`` flag and slot values (``slots``).
    """

    def get_token_columns(source_col: str, size: int) -> list[Column]:
        return [F.col(f"ahead.{source_col}_{offset}") for offset in range(size)]

    def build_window_struct(source_col: str, size: int) -> Column:
        tokens = get_token_columns(source_col, size)
        window_hash = F.when(
            tokens[-1].isNotNull(), F.xxhash64(F.lit(source_col), *tokens)
        ).alias("hash")
        slot_values = [
            F.when(token != value, value)
            for token, value in zip(
                tokens, get_token_columns("values", size), strict=True
            )
        ]
        fields = {
            "size": F.lit(size),
            "is_verbatim": F.lit(source_col == "values"),
            "slots": F.array(slot_values),
        }
        return F.struct(
            window_hash,
            "start",
            *(column.alias(name) for name, column in fields.items()),
        )

    # Zip shifted copies of the arrays to pair each token with the tokens that follow it.
    lookahead = {"template": window, "values": max([window, *verbatim_sizes])}
    shifted = [
        F.slice(name, 1 + n, F.size(name)).alias(f"{name}_{n}")
        for name in lookahead
        for n in range(lookahead[name])
    ]
    windows = F.array(
        build_window_struct("template", window),
        *(build_window_struct("values", size) for size in verbatim_sizes),
    )
    passthrough_cols = texts.drop("text").columns
    return (
        with_templates(texts)
        .select(
            *passthrough_cols,
            F.posexplode_outer(F.arrays_zip(*shifted)).alias("start", "ahead"),
        )
        .select(*passthrough_cols, F.inline_outer(windows))
        .dropna(subset="hash")
        .withColumn("slots", F.array_compact("slots"))
    )


def explode_window_hashes(
    texts: DataFrame,
    window: int,
    verbatim_sizes: Collection[int] = (),
    sparse: bool = False,
) -> DataFrame:
    """Explode ``text`` into one ``hash`` per window or sub-window, far more cheaply than ``explode_text_windows``.

    If a text is split into blocks half as long as a verbatim window, every such window contains a complete block. One
    side of a join can therefore set ``sparse`` to hash only those blocks, provided the other side hashes every n-gram
    of that length.
    """

    def build_ngram_pattern(size: int) -> str:
        use_half_blocks = (size + 1) // 2 >= _MIN_BLOCK
        ngram_pattern = f"((?:[^ ]++ ){{{(size + 1) // 2 if use_half_blocks else min(size, window)}}})"
        return "(?<![^ ])" + (
            ngram_pattern if sparse and use_half_blocks else f"(?={ngram_pattern})"
        )

    hashed_texts = with_templates(texts).withColumns(
        {
            "hashes": F.transform("template", lambda token: F.xxhash64(token)),
            "values": F.concat(F.array_join("values", " "), F.lit(" ")),
        }
    )
    # Each pass combines two n-gram hashes into the hash of an n-gram up to twice as long.
    ngram_size = 1
    while ngram_size < window:
        step = min(ngram_size, window - ngram_size)
        count = F.greatest(F.size("hashes") - step, F.lit(0))
        left_hashes = F.slice("hashes", 1, count)
        right_hashes = F.slice("hashes", 1 + step, count)
        hashed_texts = hashed_texts.withColumn(
            "hashes",
            F.zip_with(
                left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
            ),
        )
        ngram_size += step
    verbatim_ngrams = [
        F.regexp_extract_all("values", F.lit(pattern))
        for pattern in set(map(build_ngram_pattern, verbatim_sizes))
    ]
    all_hashes = F.concat(
        "hashes",
        *(
            F.transform(ngrams, lambda ngram: F.xxhash64(ngram))
            for ngrams in verbatim_ngrams
        ),
    )
    passthrough_cols = texts.drop("text").columns
    return hashed_texts.withColumn("hashes", all_hashes).select(
        *passthrough_cols, F.explode_outer("hashes").alias("hash")
    )


def prefilter_windows(windows: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``known_hashes`` without shuffling ``windows``. A few false positives may remain."""
    block_index = F.shiftrightunsigned("hash", 64 - _FILTER_BLOCK_BITS)
    bit_positions = (
        F.shiftright("hash", 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_FILTER_PROBES)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = known_hashes.groupBy(block_index.alias("block")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (block_index == F.col("block")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return windows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def find_candidate_texts(
    documents: DataFrame,
    known_hashes: DataFrame,
    window: int,
    verbatim_sizes: Collection[int] = (),
) -> DataFrame:
    """Return ``text_key`` and ``text`` for each distinct text with a window hash in ``known_hashes``.

    ``known_hashes`` must come from ``explode_window_hashes``.
    """
    spark = documents.sparkSession
    path = new_folder(spark, "suspects")
    texts = documents.select(F.sha1("text").alias("text_key"), "text")
    (
        prefilter_windows(
            explode_window_hashes(texts, window, verbatim_sizes, sparse=True),
            known_hashes,
        )
        .join(
            (
                F.broadcast(known_hashes)
                if fits_in_broadcast(known_hashes)
                else known_hashes
            ),
            "hash",
            "left_semi",
        )
        .select("text_key")
        .distinct()
        .write.parquet(path)
    )
    candidate_keys = spark.read.parquet(path)
    if fits_in_broadcast(candidate_keys):
        return texts.join(
            F.broadcast(candidate_keys), "text_key", "left_semi"
        ).distinct()
    # Deduplicate first: map-side aggregation keeps heavily duplicated texts from becoming hot keys in the join.
    return texts.dropDuplicates(["text_key"]).join(candidate_keys, "text_key")


def _find_contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return ``text_key``, ``n_items`` and the highest-coverage match, ``best``, for each contaminated text."""
    items = stored(_build_item_variants(benchmark, rules), "items")
    verbatim_sizes = items.agg(F.collect_set("verbatim_size")).first()[0]
    window_size = F.col("size")
    has_min_words = window_size - F.size("slots") >= rules.min_words
    is_eligible = F.when(
        F.col("is_verbatim"), window_size == F.col("verbatim_size")
    ).otherwise(has_min_words)
    item_windows = stored(
        explode_text_windows(items, rules.window, verbatim_sizes)
        .filter(is_eligible)
        .distinct(),
        "item-windows",
    )
    first_item = F.min_by("item", F.struct("item_id", "item")).alias("item")
    hash_index = stored(
        item_windows.groupBy("hash").agg(
            first_item, F.count_distinct("item").alias("sharers")
        ),
        "owners",
    )

    hashes_by_size = [
        explode_window_hashes(
            items.filter(F.col("verbatim_size") == size), rules.window, [size]
        )
        for size in verbatim_sizes or [1]
    ]
    known_hashes = stored(
        reduce(DataFrame.union, hashes_by_size).select("hash").distinct(), "known"
    )
    candidates = find_candidate_texts(
        documents, known_hashes, rules.window, verbatim_sizes
    )
    candidate_windows = prefilter_windows(
        explode_text_windows(candidates, rules.window, verbatim_sizes), hash_index
    )
    doc_windows = candidate_windows.select(
        "text_key",
        "hash",
        F.col("start").alias("doc_start"),
        F.col("slots").alias("doc_slots"),
    )
    hits = stored(join_lookup(doc_windows, hash_index, ["hash"], "text_key"), "hits")

    verified_pairs = stored(
        _verify_candidate_pairs(
            hits.select("text_key", "item").distinct(), hits, item_windows, rules
        ),
        "held",
    )
    unresolved_keys = (
        hits.filter(F.col("sharers") > 1)
        .select("text_key")
        .distinct()
        .join(verified_pairs, "text_key", "left_anti")
    )
    if not unresolved_keys.isEmpty():
        fallback_pairs = _find_fallback_matches(
            hits.join(unresolved_keys, "text_key", "left_semi"),
            item_windows,
            hash_index,
            rules,
        )
        verified_pairs = verified_pairs.unionByName(
            _verify_candidate_pairs(fallback_pairs, hits, item_windows, rules)
        )

    sort_key = F.struct(-F.col("coverage"), "changed_slots", "item_id", "item")
    best_match = F.min_by(F.struct("item_id", "coverage", "changed_slots"), sort_key)
    return stored(
        verified_pairs.groupBy("text_key").agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        ),
        "leaks",
    )


def _build_item_variants(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Deduplicate items, drop those without tokens, and add token counts and coverage and verbatim thresholds.

    Names cannot be detected in an all-lowercase or all-uppercase copy, so each item also gets those two variants.
    """
    token_count = F.size(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
    min_share_tokens = F.ceil(
        F.col("item_tokens") * F.lit(rules.min_share).cast("decimal(10, 9)")
    )
    return (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": F.xxhash64("text"), "item_tokens": token_count})
        .filter(F.col("item_tokens") > 0)
        .withColumn(
            "needed", F.least(min_share_tokens, F.lit(rules.min_tokens)).cast("int")
        )
        .withColumn("verbatim_size", F.least("item_tokens", F.lit(rules.min_tokens)))
        .withColumn(
            "text", F.explode(F.array("text", F.lower("text"), F.upper("text")))
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    hits: DataFrame,
    item_windows: DataFrame,
    rules: ContaminationRules,
) -> DataFrame:
    """Return the ``pairs`` whose text contains the item. Aggregated sets are bounded by the item's length."""
    pair_cols = ["text_key", "item", "item_id", "item_tokens", "needed"]
    matches = join_lookup(pairs, item_windows, ["item"], "text_key").join(
        hits.drop("item"), ["text_key", "hash"]
    )
    substitutions = F.arrays_zip(
        F.col("slots").alias("old"), F.col("doc_slots").alias("new")
    )
    alignments = matches.groupBy(
        *pair_cols, "is_verbatim", F.col("doc_start") - F.col("start")
    ).agg(
        F.array_distinct(F.flatten(F.collect_list(_window_token_positions()))).alias(
            "covered"
        ),
        F.array_distinct(F.flatten(F.collect_list(substitutions))).alias("fillings"),
    )

    # A one-to-one substitution has as many distinct pairs as it has distinct values on either side.
    num_distinct_values = F.least(
        F.size(F.array_distinct("fillings.old")),
        F.size(F.array_distinct("fillings.new")),
    )
    consistent_alignments = alignments.filter(
        num_distinct_values >= rules.min_consistency * F.size("fillings")
    )

    # An inserted or deleted word starts a new alignment, so merge all alignments of each text-item pair.
    num_changed = F.size(
        F.filter("fillings", lambda slot: slot["old"] != slot["new"])
    ).alias("changed")
    return (
        consistent_alignments.select(*pair_cols, num_changed, "covered")
        .withColumn("covered", F.explode("covered"))
        .groupBy(*pair_cols)
        .agg(
            F.size(F.collect_set("covered")).alias("tokens"),
            F.max("changed").alias("changed_slots"),
        )
        .withColumn("coverage", F.col("tokens") / F.col("item_tokens"))
        .filter(F.col("tokens") >= F.col("needed"))
    )


def _find_fallback_matches(
    hits: DataFrame,
    item_windows: DataFrame,
    hash_index: DataFrame,
    rules: ContaminationRules,
) -> DataFrame:
    """Return one matching item for each text in ``hits`` that contains any benchmark item."""
    texts = stored(
        _with_representative(hits, "text_key", "doc_start", "doc_slots"), "alike-texts"
    )
    representative_hits = hits.join(
        texts.filter(F.col("text_key") == F.col("stand_in")), "text_key", "left_semi"
    )
    template_windows = item_windows.filter(~F.col("is_verbatim"))
    representative_items = _with_representative(
        template_windows, "item", "start", "slots"
    ).filter(F.col("item") == F.col("stand_in"))
    hash_frequencies = hash_index.select("hash", "sharers")
    representative_windows = join_lookup(
        template_windows.join(representative_items, "item", "left_semi"),
        hash_frequencies,
        ["hash"],
        "item",
    )

    # Windows shared by more than `limit` items cannot reach the item's coverage threshold, even when combined.
    frequency_limits = (
        representative_windows.withColumn("token", F.explode(_window_token_positions()))
        .groupBy("item", "needed", "token")
        .agg(F.max("sharers").alias("sharers"))
        .groupBy("item", "needed")
        .agg(
            F.try_element_at(
                F.sort_array(F.collect_list("sharers"), asc=False), "needed"
            ).alias("limit")
        )
    )
    rare_windows = (
        representative_windows.join(frequency_limits, "item")
        .filter(F.col("sharers") <= F.col("limit"))
        .select("hash", "item")
    )
    pairs = (
        representative_hits.select("text_key", "hash")
        .distinct()
        .join(rare_windows, "hash")
        .select("text_key", "item")
        .distinct()
    )
    first_matches = (
        _verify_candidate_pairs(stored(pairs, "pairs"), hits, item_windows, rules)
        .groupBy(F.col("text_key").alias("stand_in"))
        .agg(F.min_by("item", F.struct("item_id", "item")).alias("item"))
    )
    return join_lookup(
        texts, stored(first_matches, "first-items"), ["stand_in"], "text_key"
    ).select("text_key", "item")


def _with_representative(
    windows: DataFrame, key_col: str, start: str, slots_col: str
) -> DataFrame:
    """Map each key to its representative, ``stand_in``: the smallest key with the same alignment signature.

    Keys share a signature if they have the same windows at the same relative offsets and repeat values in the same
    slots.
    """
    sorted_windows = F.sort_array(
        F.collect_list(
            F.struct(
                F.col(start).alias("start"), "hash", F.col(slots_col).alias("slots")
            )
        )
    )
    relative_offsets = F.transform(
        "own.start", lambda position: position - F.col("own")[0]["start"]
    )
    repeat_pattern = F.transform(
        "values", lambda value: F.array_position("values", value)
    )
    signatures = (
        windows.groupBy(key_col)
        .agg(sorted_windows.alias("own"))
        .withColumn("values", F.flatten("own.slots"))
        .select(
            key_col,
            F.sha1(
                F.to_json(F.struct("own.hash", relative_offsets, repeat_pattern))
            ).alias("shape"),
        )
    )
    representatives = stored(
        signatures.groupBy("shape").agg(F.min(key_col).alias("stand_in")), "stand-ins"
    )
    return join_lookup(signatures, representatives, ["shape"], key_col).drop("shape")


def _window_token_positions() -> Column:
    return F.sequence("start", F.col("start") + F.col("size") - 1)
