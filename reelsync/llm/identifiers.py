"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card and phone numbers.

Every scan runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int, str]]:
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor, text[start:cursor].lower()


def _find_ips(text: str) -> Iterator[tuple[int, int, str]]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield *match.span(), ".".join(octets)


def _find_cards(text: str) -> Iterator[tuple[int, int, str]]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield *match.span(), digits


def _find_phones(text: str) -> Iterator[tuple[int, int, str]]:
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 9 <= len(digits) <= 15:
            yield *match.span(), digits


def find_identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """Return ``(type, start, end, canonical value)`` tuples, ordered by type and then by start.

    Offsets are in code points. Matches are leftmost and do not overlap within a type. A match that
    fails validation is dropped, and its substrings are not retried.
    """
    finders = zip(
        IDENTIFIER_TYPES,
        (_find_emails, _find_ips, _find_cards, _find_phones),
        strict=True,
    )
    return [(id_type, *match) for id_type, finder in finders for match in finder(text)]
