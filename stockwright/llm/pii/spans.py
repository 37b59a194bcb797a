"""Regex extraction of rule-based PII spans (base spans) and candidate spans for the classifier.

The patterns run in linear time on any text: where a failed match would be retried from the next
character, a lookbehind or a possessive quantifier skips the attempts that are bound to fail too.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every pattern except the name pattern matches within a line and requires one of these characters.
_PII_PREFILTER = re.compile(r"[0-9@:=(\[]")
_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_NAME = re.compile(rf"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{{1,30}}+(?=( {_WORD})\b)")
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_ASSIGNED_OR_LONG = r"""(?:[:=] ?["']?|(?<![\w-])(?=[\w-]{20}))"""
# In each pattern, the first capture group is the span.
_CANDIDATE_REGEXES = {
    "masked_email": rf"(?<![\w.+-])([\w.+-]{{1,64}}+ ?[\[(]at[\])] ?[\w-]++(?:{_DOT}[\w-]++)+)",
    "ssn": r"(\d(?<![\w-].)\d\d-\d\d-\d{4})(?![\w-])",
    "birth_date": r"(\d(?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4}))(?!\w)",
    "local_phone": r"([\d(](?<![\w+.-].)\d{1,4}\)?[ ./-]\d{3,4}[ .-]?\d{3,5})(?![\w-])",
    "iban": r"([A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)(?!\w)",
    "ipv6": r"(?<![\w:])([\da-fA-F]{1,4}+(?:::?[\da-fA-F]{1,4}+){2,7})(?![\w:])",
    "address": rf"(\d(?<!\w.)\d{{0,4}}(?: {_WORD}){{2,4}})\b",
    "secret": _ASSIGNED_OR_LONG
    + r"""((?=[^\s"']{0,255}\d)[\w!#$%&*+/@^~-]{8,256}+)(?!\w)""",
}
_CANDIDATE_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _CANDIDATE_REGEXES.items()
}

KINDS = (*BASE_KINDS, *_CANDIDATE_REGEXES, "name")


class Span(NamedTuple):
    """The code point range [``start``, ``end``) of a text."""

    kind: str
    start: int
    end: int

    @property
    def is_base(self) -> bool:
        """Whether the span is PII by rule, regardless of the classifier's score."""
        return self.kind in BASE_KINDS


def find_candidate_spans(text: str) -> list[Span]:
    """Return all base spans and the candidates that do not overlap them, sorted by start and kind."""
    base_spans = []
    candidates = [
        Span("name", match.start(), match.end(1)) for match in _NAME.finditer(text)
    ]
    for line_bounds in _find_candidate_lines(text):
        base_spans += _find_base_spans(text, *line_bounds)
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            candidates += (
                Span(kind, *match.span(1))
                for match in pattern.finditer(text, *line_bounds)
            )
    if base_spans and candidates:
        base_mask = bytearray(len(text))
        for _, start, end in base_spans:
            base_mask[start:end] = b"\1" * (end - start)
        candidates = [
            span for span in candidates if base_mask.find(1, span.start, span.end) < 0
        ]
    return sorted(
        base_spans + candidates, key=lambda span: (span.start, KINDS.index(span.kind))
    )


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PII_PREFILTER.search(text, end):
        line_break = text.find("\n", match.start())
        end = line_break if line_break >= 0 else len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the leftmost matches of each kind that pass validation. Invalid ones are not retried."""
    if text.find("@", start, end) >= 0:
        yield from (
            Span("email", *m.span()) for m in _EMAIL.finditer(text, start, end) if m[1]
        )
    for match in _IP.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text, start, end):
        if 12 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text, start, end):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())
