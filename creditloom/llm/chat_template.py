"""Encode a conversation's turns as token ids and a loss mask, and decode them back.

Each role and text is encoded separately as ordinary text, and the markers between them are inserted as
special token ids. As a result, no token crosses a segment boundary and content can never produce a
marker's id. Control strings in content are also escaped, so parsers of the decoded text cannot mistake
them for real ones.
"""

import base64
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from creditloom.llm.arrays import lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so long runs are encoded in chunks of this size.
_MAX_RUN_CHARS = 2000
_LONG_RUN_PATTERN = re.compile(rf"(\S{{{_MAX_RUN_CHARS}}}|\s{{{_MAX_RUN_CHARS}}})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``open_turn role open_text text close_turn``.

    The loss mask covers the texts of ``trained_roles``, plus their closing markers if ``train_on_close`` is set.
    """

    open_turn: str = "<turn>"
    open_text: str = "<text>"
    close_turn: str = "</turn>"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.other_controls)
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open_turn, self.open_text, self.close_turn

    def escape(self, content: str) -> str:
        """Insert a backslash after every backslash and after the first character of every control string."""
        return self._to_escape.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", content)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        controls = "|".join(map(re.escape, (*self.markers, *self.other_controls)))
        return re.compile(rf"\\|(?={controls}).", re.DOTALL)


@dataclass(frozen=True)
class ChatCodec:
    """Chat encoder and decoder built from a template and the contents of a BPE rank file.

    The markers are assigned the three ids following the vocabulary's highest id.
    """

    rank_file: bytes
    template: ChatTemplate = ChatTemplate()
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, template: ChatTemplate = ChatTemplate()
    ) -> "ChatCodec":
        """Load a local rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        rank_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(rank_path.read_bytes(), template)

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the turns and return their token ids and loss mask."""
        open_turn, open_text, close_turn = (
            [token_id] for token_id in self.reserved_ids
        )
        segments = [
            segment
            for role, text in turns
            for segment in (
                open_turn,
                self._encode(role),
                open_text,
                self._encode(text),
                close_turn,
            )
        ]
        offsets = lengths_to_offsets(np.array([len(segment) for segment in segments]))
        trained_turns = np.flatnonzero(
            [role in self.template.trained_roles for role, _ in turns]
        )
        text_segments = trained_turns * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[text_segments]] += 1
        mask_deltas[offsets[text_segments + 1 + self.template.train_on_close]] -= 1
        ids = np.array([token for segment in segments for token in segment], np.int32)
        return ids, np.cumsum(mask_deltas[:-1]) > 0

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into formatted text, including markers and escapes."""
        return self._encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids into the ``(role, text)`` pairs originally passed to ``assemble``."""
        marker_indices = np.flatnonzero(ids >= self.reserved_ids[0]).reshape(
            -1, len(self.reserved_ids)
        )
        return [
            (self._content(ids[turn + 1 : text]), self._content(ids[text + 1 : end]))
            for turn, text, end in marker_indices
        ]

    def trained_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the unescaped text of each contiguous span selected by the loss mask."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [self._content(ids[start:end]) for start, end in spans]

    @cached_property
    def reserved_ids(self) -> list[int]:
        return [
            self._encoding.encode_single_token(marker)
            for marker in self.template.markers
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(marker.encode() in ranks for marker in self.template.markers):
            raise ValueError("a marker is an ordinary token of the vocabulary")
        marker_ids = {
            marker: rank
            for rank, marker in enumerate(
                self.template.markers, max(ranks.values()) + 1
            )
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )

    def _encode(self, content: str) -> list[int]:
        escaped = self.template.escape(content)
        chunks = (
            _LONG_RUN_PATTERN.split(escaped)
            if len(escaped) > _MAX_RUN_CHARS
            else [escaped]
        )
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def _content(self, ids: np.ndarray) -> str:
        return self.template.unescape(self.decode(ids))

    def __reduce__(self) -> tuple:
        """Pickle without the cached tokenizer, which each executor rebuilds locally."""
        return ChatCodec, (self.rank_file, self.template, self.split_pattern)
