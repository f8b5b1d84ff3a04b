"""Chat templates defined as grammars that render turns, parse them back, and escape ambiguous content.

All operations are SQL expressions. Characters are percent-encoded, so ``</s>`` becomes ``%3C/s>``.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE = "%"
# What each level escapes: nothing, the first character of each reserved string, or all occurrences of those characters.
VERBATIM, RESERVED_STRINGS, RESERVED_CHARACTERS = ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ReservedStrings:
    """Strings that must not occur in a given part of a turn."""

    strings: Sequence[str]

    def escape(self, text: Column, level: Column) -> Column:
        """Escape text at one of the ``ESCAPE_LEVELS``. The highest escapes anything that could start a reserved string."""
        minimally_escaped = fully_escaped = text
        ambiguous = [*self.strings, *map(_percent_encode, self._initials())]
        for initial in self._initials():
            suffixes = _regex_alternation(
                [reserved[1:] for reserved in ambiguous if reserved[0] == initial]
            )
            minimally_escaped = F.regexp_replace(
                minimally_escaped,
                f"{_regex_escape(initial)}(?={suffixes})",
                _percent_encode(initial),
            )
            fully_escaped = F.replace(
                fully_escaped, F.lit(initial), F.lit(_percent_encode(initial))
            )
        return (
            F.when(level == VERBATIM, text)
            .when(level == RESERVED_STRINGS, minimally_escaped)
            .otherwise(fully_escaped)
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, regardless of the level used."""
        for initial in reversed(self._initials()):
            text = F.replace(text, F.lit(_percent_encode(initial)), F.lit(initial))
        return text

    def free_run(self) -> str:
        """Return a regex matching all text up to the next reserved string, without backtracking or stack growth."""
        initials = _regex_escape(
            "".join({reserved[0]: None for reserved in self.strings})
        )
        return (
            f"(?:[^{initials}]++|(?!{_regex_alternation(self.strings)})[{initials}])*+"
        )

    def _initials(self) -> list[str]:
        return [ESCAPE, *sorted({reserved[0] for reserved in self.strings})]


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit the turns of a conversation.

    ``controls`` are the strings that a tokenizer treats as special tokens. ``frames`` maps roles to their
    dedicated opener and closer. Any other role is rendered by name between the first two strings of
    ``named``, and its turn is closed by the third. ``begin`` opens the conversation.

    To keep parsing unambiguous, every opener and closer must start with a control string, except
    that one opener may be empty, and no opener may be a prefix of another.
    """

    controls: Sequence[str]
    named: tuple[str, str, str]
    frames: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    begin: str = ""

    def __post_init__(self):
        openers, closers = zip(self.named[::2], *self.frames.values())
        nonempty_openers = [opener for opener in (self.begin, *openers) if opener]
        if any(
            ESCAPE in reserved or reserved[:1] in string.hexdigits
            for reserved in (*self.controls, self.named[1])
        ):
            raise ValueError(
                f"a control string or separator cannot be empty, hold {ESCAPE} or start with a hex digit"
            )
        if not all(
            marker.startswith(tuple(self.controls))
            for marker in (self.named[0], *nonempty_openers, *closers)
        ):
            raise ValueError("openers and closers must start with a control string")
        if openers.count("") > 1 or any(
            left.startswith(right) for left, right in permutations(nonempty_openers, 2)
        ):
            raise ValueError("the openers do not tell the roles apart")

    @property
    def in_text(self) -> ReservedStrings:
        """The strings that are reserved in a turn's text."""
        return ReservedStrings(self.controls)

    @property
    def in_name(self) -> ReservedStrings:
        """The strings that are reserved in a rendered role name."""
        return ReservedStrings((*self.controls, self.named[1]))

    def write_turn(self, turn: Column, level: Column) -> Column:
        """Render a ``(role, text)`` turn as its ``head``, ``body`` and ``tail`` at the given escape ``level``."""
        opener, separator, closer = map(F.lit, self.named)
        head, tail = (
            F.concat(opener, self.in_name.escape(turn["role"], level), separator),
            closer,
        )
        for role, frame in self.frames.items():
            head, tail = (
                F.when(turn["role"] == role, marker).otherwise(default)
                for marker, default in zip(frame, (head, tail))
            )
        body = self.in_text.escape(turn["text"], level)
        return F.struct(
            head.alias("head"),
            body.alias("body"),
            tail.alias("tail"),
            level.alias("level"),
        )

    def parse(self, text: Column) -> Column:
        """Parse text into unescaped ``(role, text)`` turns in one pass. An unparseable remainder yields a final null."""
        opener, separator, closer = map(_regex_escape, self.named)
        body = self.in_text.free_run()
        frame_patterns = (
            _regex_escape(start) + body + _regex_escape(end)
            for start, end in self.frames.values()
        )
        turn_pattern = "|".join(
            [
                opener + self.in_name.free_run() + separator + body + closer,
                *frame_patterns,
            ]
        )
        grammar = rf"\G(?:\A{_regex_escape(self.begin)})?+(?:({turn_pattern})|(?s:.+))"
        raw_turns = F.regexp_extract_all(text, F.lit(grammar), 1)
        return F.transform(
            raw_turns,
            lambda raw_turn: F.when(raw_turn != "", self._read_turn(raw_turn)),
        )

    def _read_turn(self, raw_turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            return F.substr(
                raw_turn,
                F.lit(len(opener) + 1),
                F.length(raw_turn) - len(opener) - len(closer),
            )

        def build_turn(role: Column, body: Column) -> Column:
            return F.struct(
                role.alias("role"), self.in_text.unescape(body).alias("text")
            )

        opener, separator, closer = self.named
        role_name = F.substring_index(strip_markers(opener, closer), separator, 1)
        content = F.substr(
            strip_markers(opener, closer), F.length(role_name) + len(separator) + 1
        )
        turn_by_opener = {
            start: build_turn(F.lit(role), strip_markers(start, end))
            for role, (start, end) in self.frames.items()
        }
        turn_by_opener[opener] = build_turn(self.in_name.unescape(role_name), content)
        longest_first = sorted(turn_by_opener, key=len, reverse=True)
        return F.coalesce(
            *(
                F.when(raw_turn.startswith(start), turn_by_opener[start])
                for start in longest_first
            )
        )


def _percent_encode(character: str) -> str:
    return "".join(f"{ESCAPE}{byte:02X}" for byte in character.encode())


def _regex_escape(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _regex_alternation(texts: Sequence[str]) -> str:
    return "|".join(map(_regex_escape, texts))


INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYSTEM_PROMPT]",
        "[/SYSTEM_PROMPT]",
        "[TURN]",
        "[/TURN]",
    ),
    frames={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    named=("[TURN]", "\n", "[/TURN]"),
    begin="<s>",
)
CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    named=("<|im_start|>", "\n", "<|im_end|>\n"),
)
