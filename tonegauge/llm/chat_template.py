"""A reversible chat template: render turns as text and parse them back losslessly."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Opening and closing delimiters for the standard roles.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *CUSTOM_ROLE_DELIMITERS,
)

_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_NEEDS_ESCAPE = re.compile(rf"\\|{_CONTROL.pattern}")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


class RenderedTurn(NamedTuple):
    """A turn rendered with its delimiters. The escaped text is ``formatted[start:end]``."""

    formatted: str
    start: int
    end: int


def escape(text: str) -> str:
    """Double each backslash, and insert one before the last character of each control string."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][:-1]}\\{match[0][-1]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> RenderedTurn:
    """Render one turn. The only control strings in the result are its own delimiters."""
    before_name, after_name, after_text = CUSTOM_ROLE_DELIMITERS
    opening, closing = ROLE_DELIMITERS.get(role) or (
        before_name + escape(role) + after_name,
        after_text,
    )
    body = escape(text)
    return RenderedTurn(
        opening + body + closing, len(opening), len(opening) + len(body)
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse concatenated ``render_turn`` output into (role, text) pairs."""
    delimiters = _CONTROL.finditer(formatted)
    for opening in delimiters:
        role = _ROLE_BY_DELIMITER.get(opening[0])
        if role is None:
            name_start = opening.end()
            opening = next(delimiters)
            role = unescape(formatted[name_start : opening.start()])
        yield role, unescape(formatted[opening.end() : next(delimiters).start()])
