"""Chat templates defined as small grammars that support both rendering and parsing."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote


class Turn(NamedTuple):
    """A parsed turn.

    The content spans ``start`` to ``end``, and the closing delimiter spans ``end`` to ``after``.
    """

    role: str
    content: str
    start: int
    end: int
    after: int


class ChatTemplate:
    """Renders and parses turns, each made of an opening delimiter, content and a closing delimiter.

    ``frames`` maps specific roles to their opening and closing delimiters. Any other role is
    percent-encoded and placed between the first two strings of ``named_frame``, and the third is
    its closing delimiter. Every closing delimiter must contain one of the control tokens in
    ``controls``, which must not appear unescaped in content.

    Content is escaped by inserting a backslash after the first character of each control token, so
    that a tokenizer no longer recognises it. Sequences that already look escaped get an additional
    backslash.
    """

    def __init__(
        self,
        controls: Sequence[str],
        named_frame: tuple[str, str, str],
        frames: Mapping[str, tuple[str, str]] | None = None,
    ):
        self._named_frame = named_frame
        self._frames = dict(frames or {})
        self._roles = {opening: role for role, (opening, _) in self._frames.items()}
        role_prefix, role_suffix, _ = map(re.escape, named_frame)
        fixed_openings = map(re.escape, sorted(self._roles, key=len, reverse=True))
        self._opening = re.compile(
            "|".join([rf"{role_prefix}([\w%.~-]*){role_suffix}", *fixed_openings])
        )
        self._control = re.compile("|".join(map(re.escape, controls)))
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in control_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in control_parts)
        )

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Render ``(role, content)`` pairs as text that parses back to exactly the same pairs.

        Turns are first rendered unescaped and then parsed. The first turn that fails the round
        trip is escaped and parsing resumes from there, until all turns match.

        Returns the text, the parsed turns and the number of escaped turns.
        """
        rendered_turns = [content.join(self._frame(role)) for role, content in turns]
        verified_turns: list[Turn] = []
        escaped_indices: set[int] = set()
        while True:
            text = "".join(rendered_turns)
            for turn in self.parse(
                text, verified_turns[-1].after if verified_turns else 0
            ):
                if (turn.role, turn.content) != turns[len(verified_turns)]:
                    break
                verified_turns.append(turn)
            if len(verified_turns) == len(turns):
                return text, verified_turns, len(escaped_indices)
            if len(verified_turns) in escaped_indices:
                raise ValueError(
                    "The chat template is ambiguous even for escaped content"
                )
            escaped_indices.add(len(verified_turns))
            role, content = turns[len(verified_turns)]
            rendered_turns[len(verified_turns)] = self._to_escape.sub(
                r"\g<0>\\", content
            ).join(self._frame(role))

    def parse(self, text: str, pos: int = 0) -> Iterator[Turn]:
        """Yield turns starting at offset ``pos``, stopping where the text violates the grammar."""
        while opening := self._opening.match(text, pos):
            role = (
                self._roles[opening[0]] if opening[1] is None else unquote(opening[1])
            )
            start = opening.end()
            closing = self._frame(role)[1]
            end = text.find(closing, start)
            if end < 0 or self._control.search(text, start).start() < end:
                return
            pos = end + len(closing)
            yield Turn(role, self.unescape(text[start:end]), start, end, pos)

    def unescape(self, content: str) -> str:
        """Remove one level of escaping from the control tokens in ``content``."""
        return self._escaped.sub(lambda match: match[0][0], content)

    def _frame(self, role: str) -> tuple[str, str]:
        role_prefix, role_suffix, closing = self._named_frame
        return self._frames.get(role) or (
            role_prefix + quote(role, safe="") + role_suffix,
            closing,
        )


INSTRUCTION_TAGS = ChatTemplate(
    controls=[
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ],
    named_frame=("[ROLE]", "[/ROLE] ", " </s>"),
    frames={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": ("<s>[INST] ", " [/INST]"),
        "assistant": (" ", " </s>"),
    },
)

CHATML = ChatTemplate(
    controls=["<|im_start|>", "<|im_end|>", "<|endoftext|>"],
    named_frame=("<|im_start|>", "\n", "<|im_end|>\n"),
)
