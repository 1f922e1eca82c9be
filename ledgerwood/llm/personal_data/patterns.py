"""Strict regexes and validators whose matches are always treated as PII."""

import re
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# The last three kinds have no strict regex and are detected only by the model.
ALL_KINDS = (*KINDS, "iban", "ssn", "secret")
_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span of the given `kind`, covering code points [start, end)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP_PATTERN, is_ip),
        ("card", _CARD_PATTERN, is_card),
        ("phone", _PHONE_PATTERN, is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NON_DIGIT_PATTERN.sub("", text)


def is_ip(text: str) -> bool:
    """Check whether the text contains exactly four numbers, each a valid IPv4 octet (0-255)."""
    octets = [octet.lstrip("0") for octet in _NON_DIGIT_PATTERN.split(text) if octet]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def is_ipv6(text: str) -> bool:
    """Check whether the text is a valid IPv6 address."""
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return True


def is_iban(text: str) -> bool:
    """Check an alphanumeric IBAN's length (15 to 34) and mod-97 checksum, ignoring spaces."""
    iban = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def is_card(text: str) -> bool:
    """Check whether the text contains 13 to 19 digits with a valid Luhn checksum."""
    number = extract_digits(text)
    if not 13 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    """Check whether the text contains 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Scan backwards from each "@", as matching the local part first is quadratic on long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield Span("email", start, prev_end := domain.end())
