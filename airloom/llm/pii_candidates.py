"""Extract candidate PII spans from text. All scans run in linear time."""

import re
import string
from collections.abc import Iterator

import regex

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "contact",  # an obfuscated email address
    "host",  # an IPv6 address
    "account",  # an IBAN, or a card number that fails the Luhn check
    "telephone",  # a phone number without a country code
    "identity",
    "birthdate",
    "secret",
    "address",
    "name",
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Heuristic patterns. Each group is named for the kind a match gets if the labelers accept it.
_LINE_WITH_DIGIT = re.compile(r"[0-9].*")
_NUMERIC_PII = regex.compile(
    r"""(?<![\w+./-])(?:
        (?P<host>(?=[0-9a-fA-F:]{6})(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})
      | (?P<account>[0-9]{13,19} | [0-9]{4}(?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{5}
          | [A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[0-9]{1,3})?)
      | (?P<identity>[0-9]{3}-[0-9]{2}-[0-9]{4} | [A-Z]{1,2}[0-9]{6,9}[A-Z]?)
      | (?P<birthdate>[0-9]{4}-[0-9]{2}-[0-9]{2} | [0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})
      | (?P<telephone>(?=(?:[ ()./-]{0,2}[0-9]){7})(?:\([0-9]{2,5}\)[ ]?)?[0-9]{2,12}
          (?:[ ./-][0-9]{2,8}){0,4}(?![\w-]))
      | (?P<secret>(?=[A-Za-z_+/-]{0,40}[0-9])[A-Za-z0-9_+/-]{20,}+={0,2})
      | (?P<address>[0-9]{1,5}(?:[ ]\p{Lu}\p{Ll}+){2,4})
    )(?!\w)""",
    regex.VERBOSE,
)
_ASSIGNED_VALUE = re.compile(
    r"""[:=] ?["']?(?P<secret>[^\s"',;:=]{6,128}+)(?![^\s"',;])"""
)
_OBFUSCATED_AT = re.compile(r"[\[( ][Aa][Tt][\]) ]")
_PLAIN_AT = re.compile(r"[^ ]+ [Aa][Tt] [^ \[(]+")
_OBFUSCATED_EMAIL = regex.compile(
    r"""(?<![\w.+-])(?P<contact>[\w.+-]{1,64}+(?:[ ]?[\[(]at[\])][ ]?|[ ]at[ ])
        [\w-]{1,64}+(?:(?:[ ]?[\[(]dot[\])][ ]?|[ ]dot[ ]|\.)[\w-]{1,64}+){1,4})""",
    regex.VERBOSE | regex.IGNORECASE,
)
_NAME = regex.compile(
    r"""(?P<first>\p{Lu}(?<![\w'-].)\p{Ll}++)(?:
        (?<=\b(?:Dear|Dr|Frau|Herr|Madame|Mme|Monsieur|Mr|Mrs|Ms|Prof|Sr|Sra))\.?[ ]
        (?=(?P<surname>\p{Lu}\p{Ll}++)\b)
      | [ ](?:\p{Lu}\.[ ])?(?!(?P=first)\b)(?=(?P<second>\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?)\b))""",
    regex.VERBOSE,
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the @; trying every start is quadratic on long words."""
    boundary = 0
    for domain in _DOMAIN.finditer(text):
        start = boundary + len(
            text[boundary : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        boundary = domain.start()
        if start < boundary:
            boundary = domain.end()
            yield "email", start, boundary


def _find_lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    for match in _LINE_WITH_DIGIT.finditer(text):
        yield text.rfind("\n", 0, match.start()) + 1, match.end()


def _find_base_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    yield from _find_email_spans(text)
    checks = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        matches = (match for line in lines for match in pattern.finditer(text, *line))
        yield from ((kind, *match.span()) for match in matches if is_valid(match[0]))


def _find_heuristic_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    scans = [_NUMERIC_PII.finditer(text, *line) for line in lines]
    if _OBFUSCATED_AT.search(text):
        scans.insert(0, _OBFUSCATED_EMAIL.finditer(text))
    yield from ((match.lastgroup, *match.span()) for scan in scans for match in scan)
    for match in _NAME.finditer(text):
        if match["surname"]:
            yield "name", *match.span("surname")
        else:
            yield "name", match.start(), match.end("second")
    if ":" in text or "=" in text:
        yield from (
            ("secret", *match.span("secret"))
            for match in _ASSIGNED_VALUE.finditer(text)
        )


def find_candidate_spans(text: str) -> list[Span]:
    """Return validated base spans, followed by heuristic spans that overlap no other kind.

    Base spans are the leftmost non-overlapping matches of each kind's pattern that pass validation:
    octets up to 255 for ip, 13 to 19 digits and Luhn for card, and 9 to 15 digits for phone.

    Phrases such as "me at 202.555.0143" are often not emails, so other kinds may overlap them.
    """
    lines = list(_find_lines_with_digits(text))
    spans = list(_find_base_spans(text, lines))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in _find_heuristic_spans(text, lines):
        # Name candidates may overlap, since it is not yet known which word pair is the name.
        marker = b"\2" if kind == "name" else b"\1"
        if not covered[start:end].strip(b"\0\2" if kind == "name" else b"\0"):
            if not (kind == "contact" and _PLAIN_AT.fullmatch(text, start, end)):
                covered[start:end] = marker * (end - start)
            spans.append((kind, start, end))
    return spans
