"""A ChatML-style template whose output always round-trips to the original turns.

Every special token starts with ``<|``. Within a role or text, a backslash is inserted between those
two characters, in addition to any backslashes already there. This prevents content from being
parsed as markup and leaves all other characters unchanged.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

START, END = "<|im_start|>", "<|im_end|>\n"

_TOKEN_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_TOKEN_PREFIX = re.compile(r"<\\(\\*\|)")
_ESCAPED_IN_ROLE = re.compile(r"\\[\\n]")


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render each turn as the start token, its role, a newline, its text and the end token."""
    contents = (f"{_escape_role(role)}\n{text}" for role, text in turns)
    return "".join(f"{START}{escape(content)}{END}" for content in contents)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render`` back into turns."""
    *blocks, remainder = formatted.split(END)
    if remainder or not all(
        block.startswith(START) and "\n" in block for block in blocks
    ):
        raise ValueError("the text is not a sequence of marked turns")
    parts = (unescape(block.removeprefix(START)).split("\n", 1) for block in blocks)
    return [Turn(_unescape_role(role), text) for role, text in parts]


def escape(text: str) -> str:
    return _TOKEN_PREFIX.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED_TOKEN_PREFIX.sub(r"<\1", text)


def _escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _unescape_role(role: str) -> str:
    return _ESCAPED_IN_ROLE.sub(lambda match: "\n" if match[0] == "\\n" else "\\", role)
