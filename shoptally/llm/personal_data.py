"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust the score."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from string import digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import text_or_empty
from shoptally.llm.tasks import apply_text_udf

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Recognizer(NamedTuple):
    """One kind of personal data.

    Group ``value`` of the ``pattern`` proposes a span. A match without it skips text that can't start one, which keeps
    the search linear. Texts without any of the ``signs`` are not searched. Spans of a ``certain`` kind are reported
    whatever their score.
    """

    kind: str
    pattern: re.Pattern
    signs: str
    validator: Callable[[str], bool]
    score: float
    context_words: str
    certain: bool = False


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(number: str) -> bool:
    values = [int(digit) for digit in reversed(number)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    number = _NOT_DIGIT.sub("", value)
    return 13 <= len(number) <= 19 and passes_luhn(number)


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", value)) <= 15


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] != 0
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_spanish_id(value: str) -> bool:
    # Look up the check letter by the number modulo 23.
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(value[:8]) % 23] == value[-1]


_PHONE_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        re.compile(
            r"(?P<value>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        signs="@",
        validator=bool,
        score=0.8,
        context_words="contact correo courriel email kontakt mail write",
        certain=True,
    ),
    Recognizer(
        "ip",
        re.compile(r"(?P<value>[0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        signs=digits,
        validator=_is_ipv4,
        score=0.6,
        context_words="address adresse client dirección host ip server",
        certain=True,
    ),
    Recognizer(
        "card",
        re.compile(r"(?P<value>[0-9]++(?:[ -][0-9]++)*)"),
        signs=digits,
        validator=_is_card,
        score=0.65,
        context_words="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        certain=True,
    ),
    Recognizer(
        "phone",
        re.compile(r"(?P<value>\+[0-9][ ().0-9-]+[0-9])"),
        signs="+",
        validator=_is_phone,
        score=0.6,
        context_words=_PHONE_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        re.compile(
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{0,3}[0-9]))\b"
        ),
        signs=digits,
        validator=_is_iban,
        score=0.85,
        context_words="account bank banque compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        re.compile(
            r"(?<![\w:])(?P<value>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])"
        ),
        signs=":",
        validator=_is_ipv6,
        score=0.6,
        context_words="address adresse client dirección host ip ipv server",
    ),
    Recognizer(
        "ssn",
        re.compile(r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        signs=digits,
        validator=_is_social_security_number,
        score=0.3,
        context_words="security social ssn taxpayer",
    ),
    Recognizer(
        "dni",
        re.compile(r"\b(?P<value>[0-9]{8}-?[A-Z])\b"),
        signs=digits,
        validator=_is_spanish_id,
        score=0.55,
        context_words="dni documento identidad nif",
    ),
    Recognizer(
        "local_phone",
        re.compile(
            r"(?<![\w+-])(?P<value>(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3})\b"
        ),
        signs=digits,
        validator=_is_phone,
        score=0.25,
        context_words=_PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in ``text``, in ``recognizers`` order and then by start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from 0 to 1. Spans of
    different kinds may overlap or coincide. Null and empty texts have no spans, and long texts are scanned in full.
    No shuffle is required. All rows, including duplicates, and all other columns are preserved. An existing
    ``personal_data`` column is replaced.
    """
    spans = apply_text_udf(
        lambda text: detect_pii_spans(
            text.decode(errors="replace"), recognizers, min_score
        ),
        text_or_empty(),
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>",
    )
    return docs.drop("personal_data").withColumn("personal_data", spans)


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans ``find_personal_data`` detects in ``text`` with tags such as ``[EMAIL]``, preserving nulls."""

    def redact(data: bytes) -> str:
        text = data.decode(errors="replace")
        parts = []
        cursor = 0
        for span in sorted(
            detect_pii_spans(text, recognizers, min_score), key=_span_sort_key
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn(
        "text",
        F.when(F.isnotnull("text"), apply_text_udf(redact, text_or_empty(), "string")),
    )


def detect_pii_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[Span]:
    """Return validated spans, dropping nested spans and those below ``min_score`` unless their kind is ``certain``."""
    certain_kinds = {
        recognizer.kind for recognizer in recognizers if recognizer.certain
    }
    spans = [
        span
        for recognizer in recognizers
        if any(char in text for char in recognizer.signs)
        for span in _find_validated_spans(text, recognizer)
        if recognizer.certain or span.score >= min_score
    ]
    nested_spans, max_end = set(), 0
    for span in sorted(spans, key=_span_sort_key):
        if span.end <= max_end and span.kind not in certain_kinds:
            nested_spans.add(span)
        max_end = max(max_end, span.end)
    return [span for span in spans if span not in nested_spans]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, -span.end


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in recognizer.pattern.finditer(text):
        if match["value"] and recognizer.validator(match["value"]):
            start, end = match.span("value")
            context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
            nearby_words = set(_WORD.findall(context.lower()))
            score = recognizer.score
            score += CONTEXT_BOOST * (
                not nearby_words.isdisjoint(recognizer.context_words.split())
            )
            score -= CONTEXT_PENALTY * (
                not nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
            )
            yield Span(recognizer.kind, start, end, round(min(max(score, 0.0), 1.0), 6))
