"""Transducers that deobfuscate identifiers while tracking each character's offset in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from urllib.parse import unquote

# Cyrillic and Greek letters, dashes and full stops that look like ASCII but have no NFKC mapping to it.
_HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТХаеорсухЅІЈѕіјһԁ", "ABEKMHOPCTXaeopcyxSIJsijhd", strict=True)
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορ", "ABEZHIKMNOPTYXaikvop", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
_REPEATS = {"double": 2, "triple": 3}

# Any character other than ASCII or an accented Latin letter may be a substitute for an ASCII character.
SUSPECT_CHARACTER_PATTERN = "[^\\x00-\\x7fÀ-ɏ]"
_FLAGS = re.IGNORECASE | re.ASCII
_DIGIT_WORD_PATTERN = rf"(?:(?:double|triple) )?(?:{'|'.join(DIGIT_WORDS)})\b"
_BRACKETED_AT_PATTERN = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
_BRACKETED_DOT_PATTERN = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
_OBFUSCATED_DOT_PATTERN = rf"(?:{_BRACKETED_DOT_PATTERN}| dot |_dot_|-dot-)"
# A bare "at" is common in prose, so match it only before a domain with an obfuscated dot, and never before an article.
_BARE_AT_PATTERN = rf"(?: at |_at_|-at-)(?!(?:a|an|that|the|this) )(?=[a-z0-9-]{{1,63}}?{_OBFUSCATED_DOT_PATTERN})"
# HTML character references, and URL-encoded "+", "." and "@".
_ESCAPE_PATTERN = r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period);|%(?:2b|2e|40)"


@dataclass
class RewriteResult:
    """A transducer's output. Each edit is (output start, output end, source start, source end)."""

    text: str = ""
    edits: list[tuple[int, int, int, int]] = field(default_factory=list)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        next_edit_index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[next_edit_index - 1] if next_edit_index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `replace(match)` and records the edit offsets."""

    pattern: re.Pattern
    replace: Callable[[str], str]

    def __call__(self, source: str) -> RewriteResult:
        result = RewriteResult()
        parts = []
        source_offset = 0
        output_offset = 0
        for match in self.pattern.finditer(source):
            if (replacement := self.replace(match[0])) != match[0]:
                parts += source[source_offset : match.start()], replacement
                start = output_offset + match.start() - source_offset
                source_offset = match.end()
                output_offset = start + len(replacement)
                result.edits.append(
                    (start, output_offset, match.start(), source_offset)
                )
        result.text = "".join([*parts, source[source_offset:]])
        return result


def _as_ascii(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalised = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


def _as_digits(spelled: str) -> str:
    digits, repeat_count = [], 1
    for word in re.split("[ -]", spelled.lower()):
        if word not in _REPEATS:
            digits.append(
                "+" if word == "plus" else str(DIGIT_WORDS.index(word)) * repeat_count
            )
        repeat_count = _REPEATS.get(word, 1)
    return "".join(digits)


_TRANSDUCERS = (
    Transducer(
        re.compile(_ESCAPE_PATTERN, _FLAGS), lambda escape: unescape(unquote(escape))
    ),
    Transducer(re.compile(SUSPECT_CHARACTER_PATTERN), _as_ascii),
    Transducer(
        re.compile(
            rf"\b(?:plus )?{_DIGIT_WORD_PATTERN}(?:[ -]{_DIGIT_WORD_PATTERN})*+", _FLAGS
        ),
        _as_digits,
    ),
    Transducer(re.compile(r"\bplus (?=[0-9])", _FLAGS), lambda _: "+"),
    Transducer(
        re.compile(rf"{_BRACKETED_AT_PATTERN}| @ |{_BARE_AT_PATTERN}", _FLAGS),
        lambda _: "@",
    ),
    Transducer(re.compile(_OBFUSCATED_DOT_PATTERN, _FLAGS), lambda _: "."),
)


class DeobfuscatedText:
    """Text normalised to undo homoglyphs, invisible characters, spelled-out digits and obfuscated "@" and "."."""

    def __init__(self, source: str) -> None:
        self.text, self._steps = source, []
        for transducer in _TRANSDUCERS:
            self._steps.append(transducer(self.text))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its offsets in the source."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end
