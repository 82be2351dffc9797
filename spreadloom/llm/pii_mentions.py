"""Extract PII mentions from a single text: rule matches and other candidate identifiers.

Every scan runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
CREDENTIAL_KIND = "credential"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_CANDIDATE_MARKERS = (*string.digits, "@", "[at]", "(at)")
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.%+-])(?:
        [\w.%+-]++ (?: @ | \ ?[\[(]at[\])]\ ? )                   # an address, maybe disguised
            [\w-]++ (?: (?: \. | \ ?[\[(]dot[\])]\ ? ) [\w-]++ )*+
      | [+(]?[0-9] (?: [\ ()./-]{0,2}[0-9] ){5,}+ \w*+            # six digits or more, in groups
      | (?=[\w-]*?[0-9]) [\w-]{6,}+                               # a code that holds a digit
    )""",
    re.VERBOSE,
)
# Common credential keywords followed by an assignment operator.
_CREDENTIAL_KEYWORD_PATTERN = re.compile(
    r"""(?<![a-z])(?:password|passwd|secret|token|(?:api|access|secret)[ _-]?key)"""
    r"""["']? ?[:=] ?["']?\Z""",
    re.IGNORECASE,
)
_CONTEXT_CHARACTERS = 48
_IDENTIFIER_CHAR_PATTERN = re.compile(r"[0-9@]")


class Mention(NamedTuple):
    """A span in code points. ``kind`` is None unless a rule or credential keyword matched."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus the candidate identifiers that do not overlap them."""
    if not any(marker in text for marker in _CANDIDATE_MARKERS):
        return []
    spans, covered = list(_find_rule_matches(text)), bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = (match.span() for match in _CANDIDATE_PATTERN.finditer(text))
    spans += [
        (_infer_credential_kind(text, lo, hi), lo, hi)
        for lo, hi in candidates
        if covered.find(1, lo, hi) < 0
    ]
    return [
        Mention(kind, lo, hi, text[lo:hi], _extract_context_patterns(text, lo, hi))
        for kind, lo, hi in spans
    ]


def _find_rule_matches(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    yield from (("email", *span) for span in _find_emails(text))
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, regex, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _infer_credential_kind(text: str, start: int, end: int) -> str | None:
    """Return ``CREDENTIAL_KIND`` if the span contains a letter and follows a credential keyword.

    Credentials have no fixed format, so they are identified by the keyword they are assigned to.
    """
    keyword_match = _CREDENTIAL_KEYWORD_PATTERN.search(
        text, max(0, start - _CONTEXT_CHARACTERS), start
    )
    return (
        CREDENTIAL_KIND
        if keyword_match and any(map(str.isalpha, text[start:end]))
        else None
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then extend backwards over the local part, up to the previous match."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", value)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", value)) <= 15


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the one- and two-word contexts around a span, with ``<>`` as its placeholder."""
    before = _mask_identifiers(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].split()[-2:]
    )
    after = _mask_identifiers(text[end : end + _CONTEXT_CHARACTERS].split()[:2])
    contexts = (before, []), (before[-1:], []), (before[-1:], after[:1]), ([], after)
    return sorted(
        {" ".join([*left, "<>", *right]) for left, right in contexts if left or right}
    )


def _mask_identifiers(words: list[str]) -> list[str]:
    """Lowercase the words, replacing any that may themselves be identifiers with ``#``."""
    return [
        "#" if _IDENTIFIER_CHAR_PATTERN.search(word) else word.lower() for word in words
    ]
