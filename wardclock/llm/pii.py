"""Detect and redact PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

A normalisation pipeline handles homoglyphs, accents, spaced-out characters, spelled-out numbers and spelled-out "at"
and "dot" while tracking source offsets. The same detectors run on both the raw and the normalised text. Matches found
only after normalisation are mapped back to source offsets, so redaction removes the obfuscated form without changing
the surrounding text. Credentials are also redacted because they give access to personal data.

Spark's regex functions do not return match spans, so detection runs in an Arrow UDF. No shuffle is required.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}\Z")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Maps Cyrillic and Greek letters, ideographic full stops and the minus sign to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "аеіјорсѕухһԁ" "АВСЕНІЈКМОРЅТХУ" "αικνορυ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。｡−",
    "aeijopcsyxhd" "ABCEHIJKMOPSTXY" "aikvopu" "ABEZHIKMNOPTYX" "..-",
)
# Words for the digits 0-9 in English, German, French and Spanish, followed by the English teens and tens.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_TEEN_NAMES = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TEN_NAMES = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_TEENS = {name: str(number) for number, name in enumerate(_TEEN_NAMES, start=10)}
_TENS = {name: str(digit) for digit, name in enumerate(_TEN_NAMES, start=2)}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe0f\ufeff]+")
_SPACING_HINT = re.compile(r" [@.+0-9] \S ")
_SPACED = re.compile(r"(?<!\S)[\w@.+-](?: [\w@.+-](?![\w@])){6,}+")
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |_dot_|-dot-)"
_NUMBER_WORD = (
    rf"(?:(?:(?:{'|'.join(_REPEAT_COUNTS)})[ -]|(?:{'|'.join(_TENS)})[ -](?!zero|oh))?(?:{'|'.join(_DIGITS)})"
    rf"|{'|'.join([*_TEENS, *_TENS])})\b"
)
_NUMBER = re.compile(
    rf"(?<!\w)(plus ?)?(?:[0-9]++|{_NUMBER_WORD})(?:(?:{_DOT}|[ ().,-]{{1,3}}+)(?:[0-9]++|{_NUMBER_WORD}))*+"
)
_SPELLED_DIGIT = re.compile(rf"\b({_NUMBER_WORD})(?:(?:,? |-)(?={_NUMBER_WORD}))?")
_DIGITS_WITH_LOOKALIKES = re.compile(r"[0-9][0-9lIOo]*+")
_SEPARATOR_HINT = re.compile(r"[ \[({<_-](?:at|dot|[.@])[ \])}>_-]", re.I)
_SEPARATOR = re.compile(
    rf"(?P<dot>{_DOT})|(?P<at> ?[\[({{<] ?(?:at|@) ?[\])}}>] ?| @ )"
    rf"|(?: at |_at_|-at-)(?=(?:[^\W_]|-(?!dot-|at-))++(?:(?P<spelled>{_DOT})|\.[a-z]))",
    re.I,
)
_MAILBOX_END = re.compile(r"[a-z](?:[._][a-z0-9]+|[0-9]+)\Z", re.I)
_MAX_MAILBOX = 64
_WORD_WITH_AT_SIGN = re.compile(r"(?<!\S)[^\s@]++@\S++")
_ACCENTED = re.compile(r"[\xc0-\u024f\u0300-\u036f]")

# Letters that look like digits, and the digits they map to.
_DIGIT_LETTERS, _LETTER_DIGITS = "lIOo", "1100"

# Matches values assigned to secret keywords, bearer tokens, passwords in URLs, private key bodies, and keys with a
# known provider prefix. The last capture group of each alternative is the secret.
_CREDENTIAL = re.compile(
    r"(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)[\"']? ?[:=] ?"
    r"(?:[\"']([^\s\"']{6,}+)[\"']|((?=[A-Za-z_/+.~-]{0,64}+[0-9])[\w/+=.~-]{7,}[\w=]))"
    r"|Bearer ([\w/+=.~-]{15,}[\w=])"
    r"|://[^\s:/@]++:([^\s/@]++)@"
    r"|PRIVATE KEY-----\s++((?:[A-Za-z0-9/+=]++\s*+)++)(?=-----END)"
    r"|\b(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abps]-[\w-]{10,}+|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)"
)
_CREDENTIAL_HINTS = ("=", ":", "Bearer ", "-----", "AKIA", "_", "xox", "eyJ")

# A text edit as (start, end, replacement), where end is exclusive.
Edit = tuple[int, int, str]


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``. ``disguised`` is true if found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind and a hash of unobfuscated matches, plus a list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        find_personal_data(documents)
        .withColumn(
            "plain_spans", F.filter("pii_spans", lambda span: ~span["disguised"])
        )
        .select(
            "doc_id",
            *map(count_spans, KINDS),
            F.sha2(format_spans("plain_spans"), 256).alias("base_sha256"),
            format_spans("pii_spans").alias("spans"),
            (F.size("pii_spans") - F.size("plain_spans"))
            .cast("long")
            .alias("n_disguised"),
        )
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``pii_spans``, an array of the ``Span`` matches in ``text``, sorted by start, ``KINDS`` order and end.

    Spans may overlap. Null or empty text yields an empty array, and long text is scanned in full in linear time. Rows
    are processed independently, so null IDs, duplicates and empty inputs need no special handling. An existing
    ``pii_spans`` column is overwritten; all other columns are preserved.
    """

    @F.arrow_udf("array<struct<kind:string, start:long, end:long, disguised:boolean>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "disguised": pa.bool_(),
            }
        )
        return pa.array(
            [find_spans(text.as_py() or "") for text in texts], pa.list_(span_type)
        )

    return documents.withColumn(
        "pii_spans", find_spans_udf(F.col("text").cast("string"))
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Credentials become ``[SECRET]``. Overlapping spans are merged and use the first span's placeholder. Null text and
    text without matches are unchanged. All rows and columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        values = (text.as_py() for text in texts)
        results = [
            text and redact(text, find_spans(text) + find_credentials(text))
            for text in values
        ]
        return pa.array(results, texts.type)

    return documents.withColumn("text", redact_udf(F.col("text").cast("string")))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, including obfuscated ones found only after normalisation."""
    spans = {key: Span(*key, disguised=False) for key in detect_identifiers(text)}
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end in detect_identifiers(normalised.text):
            if kind != "email" or _TOP_LEVEL_DOMAIN.search(normalised.text, start, end):
                key = (kind, *normalised.source_span(start, end))
                spans.setdefault(key, Span(*key, disguised=True))
    return sorted(
        spans.values(), key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_credentials(text: str) -> list[Span]:
    """Return the passwords, keys and tokens in ``text`` as spans of kind 'secret'."""
    if not any(hint in text for hint in _CREDENTIAL_HINTS):
        return []
    return [
        Span("secret", *match.span(match.lastindex), disguised=False)
        for match in _CREDENTIAL.finditer(text)
    ]


def redact(text: str, spans: list[Span]) -> str:
    """Return ``text`` with ``spans`` replaced by placeholders."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches. Invalid matches are not retried."""
    # Match the domain first, because trying every word as the local part takes quadratic time on long words.
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield "email", start, domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start() + 1

    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span()

    for match in _CARD.finditer(text):
        digits = _DIGIT.findall(match[0])
        luhn_terms = (
            int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
        )
        if (
            14 <= len(digits) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        ):
            yield "card", *match.span()

    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(match[0])) <= 15:
            yield "phone", *match.span()


class NormalisedText:
    """Normalised text with the offset mappings needed to map its spans back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        # One (output offsets, edits) pair for each normalisation step that applied edits.
        self._maps: list[tuple[list[int], list[Edit]]] = []
        if _NON_LATIN.search(source):
            self.text = replace_homoglyphs(source)
            self._rewrite(
                (*match.span(), "") for match in _INVISIBLE.finditer(self.text)
            )
        if _SPACING_HINT.search(self.text):
            self._rewrite(collapse_spaced_characters(self.text))
        self._rewrite(replace_digit_lookalikes(self.text))
        self._rewrite(replace_spelled_digits(self.text))
        if _SEPARATOR_HINT.search(self.text):
            self._rewrite(replace_spelled_separators(self.text))
        if "@" in self.text:
            self._rewrite(strip_email_accents(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source offsets of ``text[start:end]``, which must not be empty."""

        def map_to_input_span(
            position: int, offsets: list[int], edits: list[Edit]
        ) -> tuple[int, int]:
            index = bisect_right(offsets, position) - 1
            if index < 0:
                return position, position + 1
            edit_start, edit_end, replacement = edits[index]
            delta = position - offsets[index] - len(replacement)
            return (
                (edit_start, edit_end)
                if delta < 0
                else (edit_end + delta, edit_end + delta + 1)
            )

        for offsets, edits in reversed(self._maps):
            start = map_to_input_span(start, offsets, edits)[0]
            end = map_to_input_span(end - 1, offsets, edits)[1]
        return start, end

    def _rewrite(self, pending_edits: Iterable[Edit]) -> None:
        edits = list(pending_edits)
        if not edits:
            return
        parts, offsets, cursor, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += [self.text[cursor:start], replacement]
            offsets.append(start + shift)
            cursor = end
            shift = shift + len(replacement) - (end - start)
        self.text = "".join(parts) + self.text[cursor:]
        self._maps.append((offsets, edits))


def replace_homoglyphs(text: str) -> str:
    """Replace homoglyphs, such as full-width digits and dashes, with their ASCII equivalents, preserving offsets."""
    translation_table = {}
    for character in set(_NON_LATIN.findall(text)):
        if character.isdecimal():
            replacement = str(int(character))
        elif unicodedata.category(character) == "Pd":
            replacement = "-"
        else:
            replacement = unicodedata.normalize(
                "NFKC", character.translate(_HOMOGLYPHS)
            )
        if len(replacement) == 1 and replacement.isascii():
            translation_table[ord(character)] = replacement
    return text.translate(translation_table) if translation_table else text


def collapse_spaced_characters(text: str) -> Iterator[Edit]:
    """Yield edits that collapse spaced-out characters, e.g. "a n n @ e x . o r g" to "ann@ex.org"."""
    return (
        (i, i + 1, "")
        for match in _SPACED.finditer(text)
        for i in range(match.start() + 1, match.end(), 2)
    )


def replace_digit_lookalikes(text: str) -> Iterator[Edit]:
    """Yield edits such as "l92" to "192" for words that contain a digit and no letters except digit lookalikes."""
    cursor = 0
    for match in _DIGITS_WITH_LOOKALIKES.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_DIGIT_LETTERS))
        cursor = match.end()
        if (
            not text[start - 1 : start].isalnum()
            and not text[cursor : cursor + 1].isalnum()
        ):
            offsets = (
                i for i in range(start, match.end()) if text[i] in _DIGIT_LETTERS
            )
            yield from (
                (i, i + 1, _LETTER_DIGITS[_DIGIT_LETTERS.index(text[i])])
                for i in offsets
            )


def strip_email_accents(text: str) -> Iterator[Edit]:
    """Yield edits that strip accents from email-like words only, e.g. "ánn@exämple.org" to "ann@example.org"."""
    for word in _WORD_WITH_AT_SIGN.finditer(text):
        for letter in _ACCENTED.finditer(text, *word.span()):
            base = unicodedata.normalize("NFD", letter[0].casefold())[0]
            if base.isascii() or unicodedata.combining(base):
                yield *letter.span(), base if base.isascii() else ""


def replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert number words to digits, e.g. "plus double four 20 seven one" to "+44 20 71".

    If a number contains only one number word and it comes first or last, that word is treated as ordinary text.
    """
    # Replace the dotted capital I first to preserve offsets: it is the only character whose lowercase form is longer.
    text = text.replace("İ", "I").lower()
    for number in _NUMBER.finditer(text):
        words = list(_SPELLED_DIGIT.finditer(text, *number.span()))
        if number[1]:
            yield *number.span(1), "+"
        if len(words) == 1 and (
            words[0].start() == number.start() or words[0].end() == number.end()
        ):
            continue
        for word in words:
            yield *word.span(), _number_words_to_digits(
                *word[1].replace("-", " ").split()
            )


def _number_words_to_digits(first: str, second: str = "zero") -> str:
    if first in _REPEAT_COUNTS:
        return _DIGITS[second] * _REPEAT_COUNTS[first]
    return (
        _TENS[first] + _DIGITS[second]
        if first in _TENS
        else _TEENS.get(first) or _DIGITS[first]
    )


def replace_spelled_separators(text: str) -> Iterator[Edit]:
    """Yield edits that restore spelled-out separators, e.g. "ann [at] example dot org" to "ann@example.org".

    A bare "at" is prone to false positives, as in "find us at example.org". It is replaced only if it precedes a
    spelled-out dot, is uppercase after a lowercase letter, or follows what looks like an email local part.
    """
    for match in _SEPARATOR.finditer(text):
        start, end = match.span()
        prefix = text[max(start - _MAX_MAILBOX, 0) : start]
        is_emphasised_at = match[0] == " AT " and prefix[-1:].islower()
        if match["dot"]:
            yield start, end, "."
        elif (
            match["at"]
            or match["spelled"]
            or is_emphasised_at
            or _MAILBOX_END.search(prefix)
        ):
            yield start, end, "@"
