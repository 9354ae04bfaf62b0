"""Formats multimodal conversations as training text using only built-in Spark functions.

A message is a list of typed parts. A visitor renders each part as escaped text or as a placeholder that the model's
encoder later expands, and the chat template concatenates them in order::

    <|turn|>user<|body|>What is this?
    <|image|><|end|><|turn|>assistant<|body|>A chest film.<|end|>

Control strings in message text are escaped by inserting ``ESCAPE`` after their first character, and ``ESCAPE`` itself
is doubled. This prevents injection of template markers, and unescaping restores the original text exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.operators.joins import fits_in_broadcast
from wardclock.storage.workspace import stored

PART_TYPE = "struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>"

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>"
ESCAPE = "␛"

# This template's marker prefix, plus the control strings of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REPEAT_CHUNK_SIZE = 1024


def format_corpus_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format the plain-text ``conversations`` table of a corpus as training text with loss masks."""
    turns_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    return format_conversations(turns_df.withColumn("parts", text_parts(F.col("text"))))


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``, treating null as an empty string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, f"(?s){ESCAPE}(.)", "$1")


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in a single-element parts array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type as a piece of the output. Override a ``visit_`` method to support another encoder.

    An image expands to one token per patch, audio to ``tokens_per_second`` and a document to ``tokens_per_page``. An
    attachment with a missing or invalid size falls back to ``default_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null type is treated as text, and an unknown type as a document."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder(
            "image", part, F.when(patch_rows > 0, patch_cols * patch_rows)
        )

    def visit_audio(self, part: Column) -> Column:
        num_tokens = part["seconds"] * self.tokens_per_second
        return self.placeholder(
            "audio", part, F.when(num_tokens < 2**31, F.ceil(num_tokens))
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        """Build the placeholder for an attachment that expands to ``num_tokens`` tokens."""
        expanded_tokens = F.when(num_tokens > 0, num_tokens).otherwise(
            self.default_tokens
        )
        return _make_piece(
            part_type, F.lit(f"<|{part_type}|>"), part["uri"], expanded_tokens
        )


def format_conversations(
    messages_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    chunk_chars: int = 1 << 20,
) -> DataFrame:
    """Format ``messages_df`` (``conv_id``, ``turn``, ``role``, and ``parts``, an array of ``PART_TYPE``).

    Returns one row per ``conv_id`` with:

    * ``formatted``: the text, with a newline between the parts of a message.
    * ``loss_spans``: ``start`` and ``end``, in code points, of each assistant text part.
    * ``attachments``: ``type``, ``uri``, ``start`` and expanded ``tokens`` of each placeholder, in order.
    * ``attachment_tokens``: the sum of those tokens.

    A conversation longer than ``chunk_chars`` is split into rows flagged ``is_chunked`` to distribute it across tasks.
    Each row has the messages that start within one ``chunk_chars`` interval, and the ``offset`` of its text. Positions
    are always relative to the start of the conversation, so concatenating the chunks gives exactly the unchunked row.

    Messages are ordered by turn (nulls last), then role, then content. Duplicate rows are kept as repeated
    turns. A null role or text becomes an empty string, null parts are skipped, long texts are never split, and rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    normalized_df = messages_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.filter("parts", lambda part: part.isNotNull()), F.array()).alias(
            "parts"
        ),
    )
    lengths = F.transform(
        _render_message_pieces(visitor), lambda piece: F.length(piece["text"])
    )
    sized_df = normalized_df.withColumn("size", _array_sum(lengths))
    totals_df = sized_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("total")
    )
    long_ids_df = stored(
        totals_df.filter(F.col("total") > chunk_chars), "long-conversations"
    )
    long_ids_df = (
        F.broadcast(long_ids_df) if fits_in_broadcast(long_ids_df) else long_ids_df
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_message_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unchunked_df = sized_df.join(long_ids_df, join_condition, "left_anti").withColumns(
        {
            "offset": F.sum("size").over(running_window) - F.col("size"),
            "chunk": F.lit(0),
            "is_chunked": F.lit(False),
        }
    )
    if long_ids_df.isEmpty():
        return _assemble_chunks(unchunked_df, visitor)
    chunked_df = _with_offsets(
        sized_df.join(long_ids_df, join_condition, "left_semi")
    ).withColumns(
        {"chunk": F.floor(F.col("offset") / chunk_chars), "is_chunked": F.lit(True)}
    )
    return _assemble_chunks(unchunked_df, visitor).union(
        _assemble_chunks(chunked_df.repartition("conv_id", "chunk"), visitor)
    )


def _message_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("parts")]


def _with_offsets(messages_df: DataFrame) -> DataFrame:
    """Add each message's ``offset`` in its conversation using a distributed prefix sum over range partitions.

    Only partition totals go to a single task. Duplicate messages are collapsed before sorting to avoid partition skew.
    """
    distinct_df = messages_df.groupBy(messages_df.columns).agg(
        F.count("*").alias("copies")
    )
    sorted_df = distinct_df.orderBy("conv_id", *_message_order())
    ranges_df = stored(
        sorted_df.withColumn("range", F.struct("conv_id", F.spark_partition_id())),
        "messages",
    )
    num_chars = F.col("size") * F.col("copies")
    range_start = F.sum("chars").over(
        Window.partitionBy("range.conv_id").orderBy("range")
    ) - F.col("chars")
    starts_df = (
        ranges_df.groupBy("range")
        .agg(F.sum(num_chars).alias("chars"))
        .select("range", range_start.alias("range_start"))
    )
    range_window = (
        Window.partitionBy("range")
        .orderBy(*_message_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_copy = F.col("first_copy")
    last_copy = F.col("copies") - 1
    return (
        ranges_df.join(starts_df, "range")
        .withColumn(
            "offset",
            F.col("range_start") + F.sum(num_chars).over(range_window) - num_chars,
        )
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), last_copy, F.lit(_REPEAT_CHUNK_SIZE))),
        )
        .repartition("conv_id", "offset", "first_copy")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    first_copy,
                    F.least(first_copy + (_REPEAT_CHUNK_SIZE - 1), last_copy),
                )
            ),
        )
        .select(
            *messages_df.columns,
            (F.col("offset") + F.col("copy") * F.col("size")).alias("offset"),
        )
    )


def _assemble_chunks(messages_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Render messages that already have an ``offset`` and aggregate them into one row per ``chunk``."""
    keys = ["conv_id", "is_chunked", "chunk"]
    pieces_df = messages_df.select(
        *keys,
        "offset",
        "role",
        F.posexplode(_render_message_pieces(visitor)).alias("index", "piece"),
    )
    length = F.length("piece.text")
    end = F.col("offset") + F.sum(length).over(
        Window.partitionBy(*keys, "offset").orderBy("index")
    )
    in_loss_mask = (F.col("role") == "assistant") & (F.col("piece.type") == "text")
    spans_df = pieces_df.select(
        *keys,
        (end - length).alias("start"),
        end.alias("end"),
        in_loss_mask.alias("loss"),
        "piece.*",
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    return (
        spans_df.groupBy(*keys)
        .agg(
            F.min("start").alias("offset"),
            F.array_join(collect_sorted(F.lit(True), "text")["text"], "").alias(
                "formatted"
            ),
            collect_sorted(F.col("loss"), "end").alias("loss_spans"),
            collect_sorted(F.col("tokens").isNotNull(), "type", "uri", "tokens").alias(
                "attachments"
            ),
            F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
        )
        .drop("chunk")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, BODY, 1)
        text = F.substring_index(F.substring_index(turn, BODY, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column, offset: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask in a row that starts at ``offset``."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Also decode the marker's last character, so the text's first character is never read as a byte order mark.
        span_bytes = utf32.substr(
            4 * (span["start"] - offset) - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width (four bytes per character), so a span can be located without scanning the preceding text.
    encoded_text = F.array(F.encode(formatted, "UTF-32"))
    texts = F.transform(
        encoded_text,
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
    return F.array_join(F.flatten(texts), "")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each terminated by a newline, and ``loss_sha256`` covers the text
    in the loss mask. Per-chunk digests cannot be merged, so this audit collects each conversation's text into one row.
    Only chunked conversations require a shuffle.
    """
    text = F.col("formatted")
    is_chunked = F.col("is_chunked")
    turns = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parsed_chunk = F.struct(
        "offset",
        turns.alias("turns"),
        extract_loss_text(text, F.col("loss_spans"), F.col("offset")).alias("loss"),
        F.length(text).alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        "attachment_tokens",
    )
    unchunked_df = formatted_df.filter(~is_chunked).select(
        "conv_id", F.array(parsed_chunk).alias("chunks")
    )
    reassembled_df = (
        formatted_df.filter(is_chunked)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(parsed_chunk)))
    )

    all_turns = F.flatten("chunks.turns")
    loss_text = F.array_join("chunks.loss", "")
    return unchunked_df.union(reassembled_df).select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        *(
            _array_sum(f"chunks.{name}").alias(name)
            for name in ("formatted_chars", "n_attachments", "attachment_tokens")
        ),
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _make_piece(
    piece_type: str,
    text: Column,
    uri: Column | None = None,
    num_tokens: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(piece_type).alias("type"),
        text.alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(num_tokens).cast("long").alias("tokens"),
    )


def _render_message_pieces(visitor: PartVisitor) -> Column:
    def with_separator(part: Column, index: Column) -> Column:
        return F.array(
            _make_piece("markup", F.when(index > 0, "\n").otherwise("")),
            visitor.visit(part),
        )

    header = _make_piece(
        "markup", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    )
    body = F.flatten(F.transform("parts", with_separator))
    return F.concat(F.array(header), body, F.array(_make_piece("markup", F.lit(END))))
