"""Detect and redact PII: email and IP addresses, account and phone numbers, and credentials.

Strict regexes match the standard formats of emails, IP addresses, card numbers and phone numbers.
A semi-Markov conditional random field (CRF) detects formats they miss, such as national phone
numbers, "name [at] host [dot] org", IPv6 addresses or a card number followed directly by its expiry
date. It also detects bank accounts, social security numbers, keys and passwords, and distinguishes
all of these from dates, amounts, order numbers and checksums. Personal names are not detected.
"""

from ledgerwood.llm.personal_data.detection import (
    find_personal_data,
    fit_span_model,
    redact,
)

__all__ = ["find_personal_data", "fit_span_model", "redact"]
