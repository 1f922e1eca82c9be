"""Tests for PII detection and redaction. All addresses, numbers, keys and passwords are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwood.llm.personal_data import find_personal_data, fit_span_model, redact
from ledgerwood.llm.personal_data.detection import tag_texts
from ledgerwood.llm.personal_data.patterns import find_pattern_spans
from ledgerwood.llm.personal_data.segments import candidates
from ledgerwood.llm.personal_data.surrogates import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import sort_rows, collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HEX = "0123456789abcdef" * 2 + "a1b2c3d4"
TEXT_FRAGMENTS = (
    *"a@.+-( é7\n",
    "0",
    "255",
    "256",
    "1.2.",
    "x.y",
    "@b.c",
    "4111111111111111",
    "555 0132",
)


def is_valid_match(pii_type, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, f"{random_text(seed, 9)} u{seed}@example.org {random_text(-seed, 9)}")
        for seed in range(50)
    ]
    return fit_span_model(documents(spark, [*rows, *EDGE_CASE_DOCUMENTS]))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Call (415) 555-0132 today", [("phone", "(415) 555-0132")]),
        (
            "mail jo.doe [at] example [dot] org now",
            [("email", "jo.doe [at] example [dot] org")],
        ),
        ("card 4111 1111 1111 1111 09/27 ok", [("card", "4111 1111 1111 1111")]),
        ("seen at 192[.]0[.]2[.]17.", [("ip", "192[.]0[.]2[.]17")]),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ip", "2001:db8::8a2e:370:7334")],
        ),
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("not to GB83 WEST 1234 5698 7654 32 now", []),
        ("with number 000-12-3456.", [("ssn", "000-12-3456")]),
        (f'set token = "{HEX}" for commit {HEX[::-1]}', [("secret", HEX)]),
        (f'WOW!! TOKEN = "{HEX.upper()}"!! WOW', [("secret", HEX.upper())]),
        ("export DB_PASSWORD=madeup4test now", [("secret", "madeup4test")]),
        (f"use ghp_{'Madeup1' * 5}0 here", [("secret", f"ghp_{'Madeup1' * 5}0")]),
        (f'checksum = "{HEX}" of release-notes-2024, a token of thanks', []),
        ("on 2024-01-15 order 1234567890123456 cost 1,234.50", []),
        ("build 10.0.19041.264 of 1999-2004, see you @ home. The end", []),
    ],
)
def test_model_detects_pii_missed_by_patterns_without_false_positives(
    model, text, expected
):
    [spans] = tag_texts([text], model)
    assert [
        (pii_type, text[start:end]) for pii_type, start, end, _ in spans
    ] == expected
    assert not find_pattern_spans(text)


def test_detects_full_api_key_containing_valid_card_number(model):
    [spans] = tag_texts(["api_key: abcdef4111111111111111fedcba9a7c"], model)
    assert spans == [("card", 15, 31, True), ("secret", 9, 41, False)]


def test_predicts_span_boundaries_and_types_on_held_out_examples(model):
    examples = list(generate_synthetic_examples([], 1000, seed=99))
    predictions = model.tag([(text, candidates(text)) for text, _ in examples])
    assert (
        sum(
            spans == example[1]
            for spans, example in zip(predictions, examples, strict=True)
        )
        >= 960
    )


def test_scans_edge_case_and_long_texts_without_truncation(spark, model):
    padding = "😀" + "a" * 300_000 + " " + "9" * 100_000 + " "
    docs_df = documents(
        spark, [(1, padding + "192.0.2.1 or a@example.org"), *EDGE_CASE_DOCUMENTS]
    )
    offset = len(padding)
    expected = [
        (
            1,
            [
                ("email", offset + 13, offset + 26, True),
                ("ip", offset, offset + 9, True),
            ],
        )
    ]
    expected += [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert collect_sorted(find_personal_data(docs_df, model)) == sort_rows(expected)


def test_redact_inserts_placeholders_and_preserves_other_columns(spark, model):
    text = "é root@192.0.2.1 or (415) 555-0132, thanks"
    redacted_df = redact(documents(spark, [(1, text), *EDGE_CASE_DOCUMENTS]), model)
    expected_df = documents(
        spark, [(1, "é <EMAIL><IP> or <PHONE>, thanks"), *EDGE_CASE_DOCUMENTS]
    )
    assert collect_sorted(redacted_df) == collect_sorted(expected_df)
