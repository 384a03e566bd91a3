r"""Chat template that renders each turn as ``### <Role>: <text></turn>`` followed by a newline.

Roles and text are escaped so they cannot be parsed as markup. Backslashes are doubled, and a backslash is inserted into
each control sequence: ``##`` becomes ``#\#``, ``</turn>`` becomes ``<\/turn>``, and the special token prefix ``<|``
becomes ``<\|``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

TURN_END = "</turn>\n"

_CONTROL = re.compile(r"\\|#(?<=##)|/(?<=</)(?=turn>)|\|(?<=<\|)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEADER = re.compile(r"### ((?:[^\\:]++|\\.)*+): ", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and control sequences in ``text``."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse `escape`. Also works on a concatenation of escaped strings."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, escaped text and end marker.

    The role's first letter is capitalized, or escaped if it is already uppercase.
    """
    escaped_role = re.sub(r":|^[A-Z]", r"\\\g<0>", escape(role))
    role_label = re.sub(r"^[a-z]", lambda match: match[0].upper(), escaped_role)
    return f"### {role_label}: ", escape(text), TURN_END


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation, yielding ``(role, text)`` for each turn."""
    *turns, remainder = formatted.split(TURN_END)
    headers = [_HEADER.match(turn) for turn in turns]
    if remainder or not all(headers):
        raise ValueError(f"Not a formatted conversation: {formatted[:200]!r}")
    for turn, header in zip(turns, headers):
        escaped_role = re.sub(r"^[A-Z]", lambda match: match[0].lower(), header[1])
        yield unescape(escaped_role), unescape(turn[header.end() :])
