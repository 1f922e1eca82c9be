"""Synthetic PII and hard negatives, for training on formats that the regex patterns miss.

In a template, # is a digit, % a hex digit, ^ an uppercase letter or digit, and * any alphanumeric.
{o} is an IPv4 octet, {w} a word, {t} a top-level domain and {k} a random key; {s} is an assignment
to a secret name, and {h} to a non-secret name. If a template contains < and >, only the enclosed
text is labelled. Card numbers and IBANs get valid check digits.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from ledgerwood.llm.personal_data.crf import Example
from ledgerwood.llm.personal_data.patterns import (
    Span,
    is_card,
    is_iban,
    find_pattern_spans,
)

_PII_TEMPLATES = {
    "email": (
        *(
            "{w}@{w}.{t}",
            "{w}.{w}##@{w}.{w}.{t}",
            "{w}_{w}+{w}@{w}-{w}.{t}",
            "{w}é@{w}ü.{t}",
        ),
        *("{w} @ {w}.{t}", "{w}.{w} [at] {w} [dot] {t}", "{w}(at){w}(dot){w}(dot){t}"),
        *("{w}.##[at]{w}#.{w}.{t}", "{w} (dot) {w} (at) {w} (dot) {t}"),
    ),
    "ip": (
        *("{o}.{o}.{o}.{o}", "{o}[.]{o}[.]{o}[.]{o}", "{o}.{o}.{o}[.]{o}"),
        *("2%%%:%%%%:%%%:%%%%:%:%%%%:%%:%%%%", "2###:%%%::%%:%"),
    ),
    "card": (
        *("4###############", "5### #### #### ####", "4###-####-####-####"),
        *("5###.####.####.####", "37## ###### #####"),
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "+## ### ### ####",
            "+## (0)## #######",
            "00## ### #######",
        ),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "(0##) #### ####",
        ),
        *("0## #### ####", "0# ## ## ## ##", "0###/#######", "0#### ######"),
    ),
    "iban": (
        *(
            "DE00 #### #### #### #### ##",
            "GB00 ^^^^ #### #### #### ##",
            "ES00" + "#" * 20,
        ),
        *("FR00 #### #### #### #### #^## ###", "NL00^^^^##########"),
    ),
    "ssn": ("###-##-####",),
    "secret": (
        *["{s}<{k}>"] * 8,
        *("Authorization: Bearer <{k}>", "{s}<{w}{w}####>", "AKIA#" + "^" * 15),
        *(
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 47,
            "sk_live_#" + "*" * 23,
            "AIza#" + "*" * 34,
        ),
    ),
}
_KEY_TEMPLATES = (
    *("a#" + "%" * length for length in (14, 30, 38, 62)),
    *("#" + "*" * length for length in (11, 23, 39)),
    *(
        "#" + "^" * 31,
        "F#A#" * 10,
        "#" + "*" * 20 + "+" + "*" * 9 + "/" + "*" * 11 + "=",
    ),
)
_SECRET_NAMES = (
    "token",
    "{w}_token",
    "api_key",
    "apiKey",
    "secret",
    "password",
    "passwd",
    "pwd",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha",
    "checksum",
    "hash",
    "id",
    "{w}_id",
    "etag",
    *["{w}"] * 5,
)
_ASSIGNMENTS = (" = ", "=", ": ", ' = "', "='", '": "')
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#/0#/19##",
        "2#.0#.20##",
        "20##-0#-2# 1#:3#:4#",
        "19##-20##",
        "19##, 20##",
    ),
    *(
        "#,###.##",
        "##.###,##",
        "# ### ###",
        "###,###,###",
        "### ### ###",
        "##.######, -##.######",
    ),
    *(
        "#.#.##",
        "##.#.####.###",
        "3##.{o}.{o}.{o}",
        "{o}.{o}.9##.{o}",
        "978-#-##-######-#",
    ),
    *(
        "#, #, #, #, #",
        "## ## ## ##",
        "# # # #",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    *(
        "###-###",
        "#####-####",
        "(20##) ###-###",
        "@{w}",
        "{w} @{w}",
        "{w} @ {w}",
        "# @ #.##",
    ),
    *(
        "%" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        *("#" * length for length in range(4, 20)),
    ),
    *(
        "%%:%%:%%:%%:%%:%%",
        "PO## #### #### #### #### ##",
        "{w}{w}##",
        "{w}-{w}-20##",
        "{w}/##/{w}",
    ),
    *["{k}", "{h}{k}", "{h}{k}"] * 3,
)
_LEFT_SEPARATORS = (*[" "] * 6, "\n", ": ", ". ", " (", ' "', " ## ")
_RIGHT_SEPARATORS = (
    *[" "] * 6,
    "\n",
    ". ",
    ".\n",
    ", ",
    ") ",
    '" ',
    "! ",
    " ## ",
    " 0#/2# ",
)


def generate_synthetic_examples(
    contexts: Sequence[tuple[str, str]], count: int, seed: int
) -> Iterator[Example]:
    """Yield labelled examples, half of them hard negatives, in random (before, after) contexts."""
    rng = random.Random(seed)
    positives = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    hard_negatives = [(None, template) for template in _HARD_NEGATIVE_TEMPLATES]
    for i in range(count):
        kind, template = rng.choice(positives if i % 2 else hard_negatives)
        prefix, _, value = (
            _fill_template(template, rng).removesuffix(">").rpartition("<")
        )
        value = _with_check_digits(kind, value)
        before, after = rng.choice(contexts or [(_fill_template("{w}", rng),) * 2])
        # Occasionally place the value at the start or end of the text.
        before = (
            before + _fill_template(rng.choice(_LEFT_SEPARATORS), rng)
            if rng.random() < 0.9
            else ""
        )
        before += prefix
        closing_quote = "".join(re.findall(r"[\"'](?=[^\"' ]*\Z)", prefix + value))
        suffix = closing_quote + _fill_template(rng.choice(_RIGHT_SEPARATORS), rng)
        text = (
            before + value + (suffix + after if rng.random() < 0.8 else suffix.rstrip())
        )
        yield text, (
            [Span(kind, len(before), len(before + value))]
            if kind
            else find_pattern_spans(text)
        )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return next(filter(is_card, (value[:-1] + digit for digit in digits)))
    if kind == "iban":
        return next(
            filter(is_iban, (f"{value[:2]}{n:02d}{value[4:]}" for n in range(2, 99)))
        )
    return value


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_assignment(names: Sequence[str]) -> str:
        name = _fill_template(rng.choice(names), rng)
        return rng.choice((name, name.upper())) + rng.choice(_ASSIGNMENTS)

    generators = {
        "#": lambda: rng.choice(digits),
        "%": lambda: rng.choice(digits + "abcdef"),
        "^": lambda: rng.choice(digits + ascii_uppercase),
        "*": lambda: rng.choice(digits + ascii_letters),
        "{k}": lambda: _fill_template(rng.choice(_KEY_TEMPLATES), rng),
        "{s}": lambda: generate_assignment(_SECRET_NAMES),
        "{h}": lambda: generate_assignment(_NON_SECRET_NAMES),
        "{o}": lambda: str(rng.randrange(256)),
        "{w}": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
        "{t}": lambda: rng.choice(("com", "org", "net", "de", "fr", "es")),
    }
    return re.sub(r"[#%^*]|\{.\}", lambda match: generators[match[0]](), template)
