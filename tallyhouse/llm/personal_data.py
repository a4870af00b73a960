"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

The patterns run on the original text and again on its deobfuscated form, whose matches are mapped back to the
original offsets. All patterns run in linear time, even on long sequences of digits or letters.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.deobfuscation import (
    DIGIT_WORDS,
    SUSPECT_CHARACTER_PATTERN,
    DeobfuscatedText,
)
from tallyhouse.llm.texts import ChunkFunction, map_texts

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# `_CARD_PATTERN` merges a card number with an adjacent number. This still matches it if it has no separators.
_CONTIGUOUS_CARD_PATTERN = re.compile(
    r"[0-9](?<![0-9A-Za-z.][0-9])[0-9]{12,18}+(?![0-9A-Za-z])"
)
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}$")
# Every PII value, obfuscated or not, contains a match for this pattern.
_PII_PREFILTER_PATTERN = (
    rf"[0-9@]|{SUSPECT_CHARACTER_PATTERN}"
    rf"|(?i:\b(?:{'|'.join(DIGIT_WORDS)}|dot|commat)\b|_dot_|[\[({{<] ?(?:at|\.) ?[\])}}>])"
)


class Span(NamedTuple):
    """A PII match in code point offsets, end exclusive. `plain` means the base patterns match the original text."""

    kind: str
    start: int
    end: int
    plain: bool


def detect_pii(text: Column | str) -> Column:
    """Return an array of every `Span` in the text, sorted by kind in `PII_KINDS` order, then by start offset.

    Plain spans of the same kind never overlap; spans of different kinds may. Null and empty texts have no spans.
    """
    span_schema = "struct<kind: string, start: long, end: long, plain: boolean>"
    return map_texts(
        text,
        lambda: _with_pii_prefilter(find_spans, otherwise=[]),
        f"array<{span_schema}>",
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII match with a placeholder such as `[EMAIL]`. Overlapping matches share one placeholder.

    All other text and nulls are preserved. Only modified texts are serialised back from Python.
    """
    return F.coalesce(
        map_texts(text, lambda: _with_pii_prefilter(_redact, otherwise=None), "string"),
        text,
    )


def find_spans(text: str) -> list[Span]:
    raw_matches = set(_find_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    extra_matches = [
        *_find_valid_matches(
            "card", _CONTIGUOUS_CARD_PATTERN, _is_card, deobfuscated.text
        )
    ]
    if deobfuscated.text != text:
        extra_matches += [
            match
            for match in _find_identifiers(deobfuscated.text)
            if _is_plausible_match(deobfuscated.text, *match)
        ]
    remapped_matches = {
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in extra_matches
    }
    spans = [
        Span(*match, plain=match in raw_matches)
        for match in raw_matches | remapped_matches
    ]
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _with_pii_prefilter(
    function: Callable[[str], object], otherwise: object
) -> ChunkFunction:
    """Wrap `function` to run only on texts that pass a fast PII prefilter, returning `otherwise` for the rest."""

    def process_batch(batch: list[bytes]) -> list:
        texts = [text.decode(errors="replace") for text in batch]
        mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _PII_PREFILTER_PATTERN
        ).to_pylist()
        return [
            function(text) if is_candidate else otherwise
            for text, is_candidate in zip(texts, mask)
        ]

    return process_batch


def _redact(text: str) -> str | None:
    parts, offset = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]]) if parts else None


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_emails(text)
    yield from _find_valid_matches("ip", _IP_PATTERN, _is_ip, text)
    yield from _find_valid_matches("card", _CARD_PATTERN, _is_card, text)
    yield from _find_valid_matches(
        "phone",
        _PHONE_PATTERN,
        lambda number: 9 <= sum(map(str.isdigit, number)) <= 15,
        text,
    )


def _find_valid_matches(
    kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple]:
    return (
        (kind, *match.span()) for match in pattern.finditer(text) if is_valid(match[0])
    )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan backwards for its local part, to avoid testing every word as a local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_plausible_match(text: str, kind: str, start: int, end: int) -> bool:
    """Require an alphabetic TLD for emails, since deobfuscation can turn a price like "2 @ 3.50" into an address."""
    return kind != "email" or bool(_TLD_PATTERN.search(text[start:end]))


def _is_ip(address: str) -> bool:
    return all(
        octet.lstrip("0").zfill(3) <= "255" and len(octet.lstrip("0")) <= 3
        for octet in address.split(".")
    )


def _is_card(number: str) -> bool:
    card_digits = number.replace(" ", "").replace("-", "")
    if not 13 <= len(card_digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in card_digits[-2::-2])
    return (sum(map(int, card_digits[::-2])) + sum(doubled)) % 10 == 0
