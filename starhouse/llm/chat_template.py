"""A chat template that round-trips losslessly for arbitrary text."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Opening and closing markers for the standard roles. Any other role name is written between [ROLE] and [TEXT].
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/TEXT]"
CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Wrap each turn in its role's markers. Text is escaped, so every control string in the output is a marker."""
    parts = []
    for role, text in turns:
        opening, closing = MARKERS.get(role) or (
            OTHER_ROLE + escape(role) + OTHER_TEXT,
            OTHER_END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(formatted: str) -> Iterator[Turn]:
    """Parse the output of ``render`` back into the original turns."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    custom_role = ""
    for marker, text in zip(parts[0::2], parts[1::2]):
        if marker == OTHER_ROLE:
            custom_role = unescape(text)
        elif marker == OTHER_TEXT or marker in _ROLE_BY_OPENING_MARKER:
            yield Turn(_ROLE_BY_OPENING_MARKER.get(marker, custom_role), unescape(text))
