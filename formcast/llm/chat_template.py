"""Chat template grammar, with a parser and a renderer that validates its output by round trip."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Opening and closing delimiters per role. Any other role name is written between the first two
# FALLBACK_ROLE_DELIMITERS. RESERVED_TOKENS are never emitted but are special to tokenizers.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
RESERVED_TOKENS = ("<s>", "<unk>")

_REFERENCE_CHARACTERS = frozenset("&#0123456789;")


class Turn(NamedTuple):
    role: str
    text: str


class Transcript(NamedTuple):
    """Formatted text, its turns, and the code point span of each turn's escaped text."""

    text: str
    turns: list[Turn]
    spans: list[tuple[int, int]]


def _build_alternation_regex(strings) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _reference(character: str) -> str:
    return f"&#{ord(character)};"


class ChatTemplate:
    """Render and parse turns delimited by control strings, which may not appear anywhere else::

        transcript = { turn }
        turn       = opening, content, closing | "[ROLE]", content, "[/ROLE]", content, "[/TURN]"

    Conflicting characters in content are escaped as numeric character references: ``</s>`` becomes
    ``&#60;/s>``. Unlike a backslash prefix, this breaks up the control string, so tokenizers cannot
    match it either.
    """

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        fallback_delimiters: tuple[str, str, str] = FALLBACK_ROLE_DELIMITERS,
        reserved_tokens: Sequence[str] = RESERVED_TOKENS,
    ):
        self._marks = {**role_delimiters, None: fallback_delimiters}
        self._opened_by = {
            delimiters[0]: role for role, delimiters in self._marks.items()
        }
        self.controls = {
            *reserved_tokens,
            *(
                delimiter
                for delimiters in self._marks.values()
                for delimiter in delimiters
            ),
        }
        characters = set("".join(self.controls))
        if "" in self.controls or len(self._opened_by) < len(self._marks):
            raise ValueError(
                "control strings must not be empty, and openings must differ"
            )
        if characters & _REFERENCE_CHARACTERS:
            raise ValueError("control strings must not hold digits, '&', '#' or ';'")
        self._escaped = {
            _reference(character): character for character in {"&", *characters}
        }
        self._control = re.compile(_build_alternation_regex(self.controls))
        self._reference = re.compile(_build_alternation_regex(self._escaped))
        # Escape patterns, from least to most aggressive. The last also breaks up control strings
        # that would form across the boundary between content and a delimiter.
        self._conflicts = (
            re.compile(
                f"(?={_build_alternation_regex([*self.controls, *self._escaped])}).",
                re.DOTALL,
            ),
            re.compile(_build_alternation_regex(self._escaped.values())),
        )

    def unescape(self, content: str) -> str:
        return self._reference.sub(lambda match: self._escaped[match[0]], content)

    def _render_turn(self, turn: Turn, escape_level: int) -> str:
        role, text = (
            (
                self._conflicts[escape_level - 1].sub(
                    lambda match: _reference(match[0]), value
                )
                if escape_level
                else value
            )
            for value in turn
        )
        if turn.role in self._marks:
            opening, closing = self._marks[turn.role]
            return opening + text + closing
        opening, separator, closing = self._marks[None]
        return opening + role + separator + text + closing

    def parse(self, text: str) -> Transcript:
        """Parse a transcript in one pass, raising ``ValueError`` if it violates the grammar."""
        turns, spans, position = [], [], 0
        control_matches = self._control.finditer(text)
        for opening in control_matches:
            if opening.start() != position or opening[0] not in self._opened_by:
                break
            role = self._opened_by[opening[0]]
            contents = []
            position = opening.end()
            for expected in self._marks[role][1:]:
                match = next(control_matches, None)
                if not match or match[0] != expected:
                    raise ValueError(f"expected {expected} after position {position}")
                span = (position, match.start())
                position = match.end()
                contents.append(self.unescape(text[slice(*span)]))
            turns.append(Turn(contents[0] if role is None else role, contents[-1]))
            spans.append(span)
        if position != len(text):
            raise ValueError(f"expected a turn at position {position}")
        return Transcript(text, turns, spans)

    def _round_trip(self, text: str, turns: list[Turn]) -> Transcript | None:
        try:
            transcript = self.parse(text)
        except ValueError:
            return None
        return transcript if transcript.turns == turns else None

    def render(self, turns: list[Turn]) -> Transcript:
        """Format the turns, escaping conflicting ones until the output round-trips through ``parse``.

        Turns without conflicts are emitted verbatim.
        """
        rendered = [self._render_turn(turn, 0) for turn in turns]
        for escape_level in range(1, len(self._conflicts) + 1):
            if transcript := self._round_trip("".join(rendered), turns):
                return transcript
            rendered = [
                (
                    text
                    if self._round_trip(text, [turn])
                    else self._render_turn(turn, escape_level)
                )
                for text, turn in zip(rendered, turns)
            ]
        if transcript := self._round_trip("".join(rendered), turns):
            return transcript
        raise ValueError("the template's own control strings run into each other")
