"""Extract candidate identifiers and their context patterns from text."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds that rules detect by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")

# Distinguishes identifiers from words: a digit, an underscore, or a literal or obfuscated "@".
_IDENTIFIER_HINT = re.compile(r"[0-9@_\[(](?:(?<![\[(])|at[\])])")
# Matches a word plus any segments joined by punctuation, as digit groups, or by "[at]" and "[dot]".
_COMPOUND_IDENTIFIER = re.compile(
    r"""(?:[@+]|\((?=[0-9]))?\w++
    (?:(?:[@.%+/-]|(?<=[0-9])\)?[ -]?\(?(?=[0-9])|\ ?[\[(](?:at|dot)[\])]\ ?)\w++)*+""",
    re.VERBOSE,
)
_MIN_IDENTIFIER_LENGTH = 5
# A secret is a quoted alphanumeric string with at least this length and entropy (bits/character).
_QUOTES = ("'", '"')
_SECRET_LENGTH = 32
_SECRET_ENTROPY = 3.5
_TOKEN = re.compile(r"\w+|[^\w\s]")
_WORD_WITH_DIGIT = re.compile(r"\w*[0-9]\w*")
_CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """A text span with code point offsets. `kind` is None unless a rule matched it."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return base rule matches sorted by kind and start, then all other candidate identifiers."""
    base_mentions, other_mentions = [], []
    for offset, line in _iter_candidate_lines(text):
        matched_mask = bytearray(len(line))
        for kind, start, end in find_base_matches(line):
            base_mentions.append(_build_mention(line, offset, kind, start, end))
            matched_mask[start:end] = b"\1" * (end - start)
        for match in _COMPOUND_IDENTIFIER.finditer(line):
            start, end = match.span()
            if (
                end - start >= _MIN_IDENTIFIER_LENGTH
                and _IDENTIFIER_HINT.search(match[0])
                and not any(matched_mask[start:end])
            ):
                is_secret = line.endswith(_QUOTES, 0, start) and _has_high_entropy(
                    match[0]
                )
                other_mentions.append(
                    _build_mention(
                        line, offset, "secret" if is_secret else None, start, end
                    )
                )
    return (
        sorted(base_mentions, key=lambda mention: BASE_KINDS.index(mention.kind))
        + other_mentions
    )


def find_base_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per kind, skipping those that fail validation."""
    # Searching outwards from the "@" gives the same matches as a search from the left, which
    # would take quadratic time on a long run of letters.
    previous_end = 0
    for domain_match in _EMAIL_DOMAIN.finditer(text):
        min_start = max(
            previous_end, text.rfind("@", previous_end, domain_match.start())
        )
        start = min_start + len(
            text[min_start : domain_match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain_match.start():
            yield "email", start, domain_match.end()
            previous_end = domain_match.end()
    for kind, regex, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, lambda value: 9 <= len(_NOT_DIGIT.sub("", value)) <= 15),
    ):
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn checksum."""
    digits = _NOT_DIGIT.sub("", value)
    weighted = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)
    return 13 <= len(digits) <= 19 and sum(map(int, weighted)) % 10 == 0


def _has_high_entropy(value: str) -> bool:
    if len(value) < _SECRET_LENGTH or not (value.isascii() and value.isalnum()):
        return False
    probabilities = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _SECRET_ENTROPY


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) only for lines with an identifier hint; identifiers never span lines."""
    end = 0
    while hint := _IDENTIFIER_HINT.search(text, end):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.start()) % (len(text) + 1)
        yield start, text[start:end]


def _build_mention(
    line: str, offset: int, kind: str | None, start: int, end: int
) -> Mention:
    """Build a mention with patterns of up to three tokens before, two after, and one per side."""
    tokens_before = _tokenize_context(line[max(start - _CONTEXT_CHARS, 0) : start])
    tokens_after = _tokenize_context(line[end : end + _CONTEXT_CHARS])
    patterns = []
    for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2)):
        left = tokens_before[len(tokens_before) - n_before :]
        right = tokens_after[:n_after]
        has_full_context = n_before <= len(tokens_before) and n_after <= len(
            tokens_after
        )
        if has_full_context and any(map(str.isalpha, left + right)):
            patterns.append(" ".join([*left, "<>", *right]))
    return Mention(kind, offset + start, offset + end, line[start:end], patterns)


def _tokenize_context(context: str) -> list[str]:
    return _TOKEN.findall(_WORD_WITH_DIGIT.sub("0", context.lower()))
