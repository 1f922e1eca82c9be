"""Candidate segment generation and segment-level feature extraction."""

import re
from collections.abc import Iterator
from itertools import product
from string import digits

from ledgerwood.llm.personal_data.patterns import (
    extract_digits,
    is_card,
    is_iban,
    is_ip,
    is_ipv6,
)

# Limit numeric candidates to the longest card number, and email candidates to a window around "@".
_MAX_DIGITS = 19
_MAX_SCAN_CHARS = 64
_NUMBER_RUN_PATTERN = re.compile(r"[0-9](?:[^\w\n]{0,3}[0-9]){3,}+")
_NUMBER_PATTERN = re.compile(r"[0-9]+")
_AT_SIGN_PATTERN = re.compile(r"@|\[at\]|\(at\)|\[AT\]|\(AT\)")
_EMAIL_PART_PATTERN = r"(?:[\w.%+-]| ?[\[(](?i:dot)[\])] ?)+"
_NAME_BEFORE = re.compile(rf"(?>{_EMAIL_PART_PATTERN}) ?\Z")
_NAME_AFTER = re.compile(rf" ?{_EMAIL_PART_PATTERN}")
_MAX_KEY_LENGTH = 512
_KEY_PATTERN = re.compile(
    r"(?<![\w+/-])[A-Za-z0-9_+/-]{8,}+(?!\w)(?:={1,2}(?![\w\"'=]))?"
)
_KEY_PREFIX_PATTERN = re.compile(r"[a-z]{2,5}[_-]|[A-Za-z]{4}|")
_IBAN_PATTERN = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_IPV6_CANDIDATE_PATTERN = re.compile(
    r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}(?!\w)"
)
_CHAR_CLASS_PATTERNS = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[g-zG-Z]", "[-_]", "[+/=]"))
)
_WORD_PATTERN = re.compile(r"\w+")
_LETTERS_PATTERN = re.compile(r"[^\W0-9]+")
_DIGIT_MASK_TABLE = str.maketrans(digits, "9" * 10)


def may_hold_data(text: str) -> bool:
    """Check for a digit or a literal or obfuscated "@". No PII is detected without one."""
    return any(
        marker in text for marker in (*digits, "@", "[at]", "(at)", "[AT]", "(AT)")
    )


def candidates(text: str) -> set[tuple[int, int]]:
    """Return (start, end) offsets of all length-limited number, email and code candidates."""
    return {*_find_number_candidates(text), *_find_email_candidates(text), *codes(text)}


def codes(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets of length-limited key, IBAN and IPv6 candidates."""
    for key in _KEY_PATTERN.finditer(text):
        if (
            len(key[0]) <= _MAX_KEY_LENGTH
            and _NUMBER_PATTERN.search(key[0])
            and _LETTERS_PATTERN.search(key[0])
        ):
            yield key.span()
    for iban in _IBAN_PATTERN.finditer(text):
        ends = (group.end() for group in _WORD_PATTERN.finditer(text, *iban.span()))
        yield from ((iban.start(), end) for end in ends if end - iban.start() >= 15)
    yield from (ipv6.span() for ipv6 in _IPV6_CANDIDATE_PATTERN.finditer(text))


def features(text: str, start: int, end: int) -> list[str]:
    """Extract shape, validation and context features for a segment."""
    span = text[start:end]
    before = text[max(start - 24, 0) : start]
    after = text[end : end + 6]
    span_digits = extract_digits(span)
    left_shape = _word_shape(before[-2:])
    right_shape = _word_shape(after[:2])
    prev_word = "".join(_LETTERS_PATTERN.findall(before.lower())[-1:])
    if at_sign := _AT_SIGN_PATTERN.search(span):
        domain = re.sub(
            r" ?[\[(]dot[\])] ?", ".", span[at_sign.end() :].strip().lower()
        )
        validation = (
            f"domain={bool(re.fullmatch(r'[\w-]+(\.[\w-]+)*\.[^\W0-9_]{2,}', domain))}"
        )
        adjacent_dots = (
            bool(re.search(r"(?i)dot[\])] ?\Z", before)),
            "dot" in after.lower(),
        )
        type_features = [
            f"at={_word_shape(span[max(at_sign.start() - 1, 0) : at_sign.end() + 1])}",
            f"dot={adjacent_dots}",
        ]
    elif _IPV6_CANDIDATE_PATTERN.fullmatch(span):
        validation = f"ipv6={is_ipv6(span)}"
        type_features = []
    elif _IBAN_PATTERN.fullmatch(span) and (is_iban(span) or " " in span):
        validation = f"iban={is_iban(span)}"
        type_features = []
    elif _LETTERS_PATTERN.search(span):
        validation = "key"
        type_features = _extract_key_features(span, before, prev_word)
    else:
        validation = f"card={is_card(span)},ip={is_ip(span)}"
        type_features = [
            f"shape={span.translate(_DIGIT_MASK_TABLE)}",
            f"outline={_word_shape(span)},{validation}",
            f"digits={len(span_digits)},{validation}",
            f"digits={len(span_digits)},zero={span_digits.startswith('0')},grouped={span_digits != span}",
        ]
    return [
        "any",
        validation,
        *type_features,
        f"left={left_shape}",
        f"right={right_shape}",
        f"cue={prev_word}",
    ]


def _extract_key_features(span: str, before: str, prev_word: str) -> list[str]:
    """Extract features that separate keys from checksums, e.g. issuer prefix and variable name."""
    char_classes = [bool(pattern.search(span)) for pattern in _CHAR_CLASS_PATTERNS]
    is_assigned = before.rstrip(" \"'").endswith(("=", ":"))
    return [
        f"alphabets={char_classes},size={len(span).bit_length()}",
        f"prefix={_KEY_PREFIX_PATTERN.match(span)[0]},long={len(span) >= 20}",
        f"name={prev_word[-3:]},assigned={is_assigned}",
        f"name={prev_word.rpartition('_')[2][-6:]}",
    ]


def _word_shape(text: str) -> str:
    return _NUMBER_PATTERN.sub("9", _LETTERS_PATTERN.sub("a", text))


def _find_number_candidates(text: str) -> Iterator[tuple[int, int]]:
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        digit_groups = [
            match.span() for match in _NUMBER_PATTERN.finditer(text, *run.span())
        ]
        for i, (start, _) in enumerate(digit_groups):
            digit_count = 0
            for group_start, end in digit_groups[i : i + _MAX_DIGITS]:
                if (digit_count := digit_count + end - group_start) > _MAX_DIGITS:
                    break
                if digit_count >= 4:
                    yield start, end
                    if start and text[start - 1] in "+(":
                        yield start - 1, end


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    for at_sign in _AT_SIGN_PATTERN.finditer(text):
        local_part = _NAME_BEFORE.search(
            text, max(at_sign.start() - _MAX_SCAN_CHARS, 0), at_sign.start()
        )
        domain = _NAME_AFTER.match(text, at_sign.end(), at_sign.end() + _MAX_SCAN_CHARS)
        if local_part and domain:
            starts = [
                word.start()
                for word in _WORD_PATTERN.finditer(text, *local_part.span())
            ]
            ends = [word.end() for word in _WORD_PATTERN.finditer(text, *domain.span())]
            yield from product(starts, ends)
