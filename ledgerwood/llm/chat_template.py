"""Chat template rendering and parsing, with escaping to prevent special token injection."""

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a chat turn as a (header, body, footer) tuple."""
    return (
        f"{TURN_START}{escape(role).replace('\n', r'\n')}\n",
        escape(text),
        f"{TURN_END}\n",
    )


def parse_turns(rendered_chat: str) -> list[tuple[str, str]]:
    """Parse a rendered chat into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered_chat)
    ]


def escape(text: str) -> str:
    """Escape backslashes and the "<|" prefix shared by all special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse `escape` and the newline escaping applied to roles."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)
