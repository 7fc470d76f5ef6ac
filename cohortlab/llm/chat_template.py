"""Chat template for lossless serialization of conversations to and from text."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

# Markers of this form cannot overlap or be formed accidentally at the boundary between text and a marker.
_MARKER_PATTERN = re.compile(r"<[^<>\\]+>")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

# A (role, text) pair.
Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``<turn>role<text>content</turn>``, or with three custom angle-bracket markers.

    Markers and ``reserved`` strings, such as a tokenizer's special tokens, are escaped in the input to prevent
    injection: a backslash is inserted after the first character, as in ``<\/turn>``, and backslashes are doubled.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or not all(
            map(_MARKER_PATTERN.fullmatch, self.markers)
        ):
            raise ValueError(
                "The markers must be three different names in angle brackets, without a backslash"
            )
        if any(len(token) < 2 or "\\" in token for token in self.reserved):
            raise ValueError(
                "A reserved string must have at least two characters, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three markers, in the order they appear in a turn."""
        return self.turn_start, self.text_start, self.turn_end

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the half-open code point span of each turn's text."""
        pieces, spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            start = length + len(header)
            spans.append((start, start + len(body)))
            pieces += header, body, self.turn_end
            length = start + len(body) + len(self.turn_end)
        return "".join(pieces), spans

    def prompt(self, turns: Iterable[Turn], role: str = "assistant") -> str:
        """Render the generation prompt for ``role``. Its tokens match those that precede a response in training."""
        return self.render([*turns, (role, "")])[0].removesuffix(self.turn_end)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into the original turns."""
        *turns, rest = rendered.split(self.turn_end)
        parts = [
            turn.removeprefix(self.turn_start).split(self.text_start) for turn in turns
        ]
        if rest or not all(
            turn.startswith(self.turn_start) and len(pair) == 2
            for turn, pair in zip(turns, parts)
        ):
            raise ValueError("The text was not written by this template")
        return [(self.unescape(role), self.unescape(text)) for role, text in parts]

    def escape(self, text: str) -> str:
        """Escape markers, reserved strings and backslashes in ``text``."""
        return self._before_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`. Also works on a concatenation of escaped strings."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    @cached_property
    def _before_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([r"\\", *patterns]))
