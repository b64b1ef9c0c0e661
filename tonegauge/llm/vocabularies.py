"""Adapters that split pretrained tokenizers into pre-tokenization and subword tokenization.

Subword pieces never cross pre-token boundaries, so a text's token count is the sum of the piece
counts of its pre-tokens.
"""

import base64
import json
import os
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import regex

from tonegauge.errors import TonegaugeError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level BPE pre-tokens: contractions, letters, numbers, other symbols and whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The symbol SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"


class BaseTokenizer(Protocol):
    """A loaded tokenizer that does not add BOS/EOS tokens, truncate or pad."""

    def pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens that are tokenized independently."""

    def count_pieces(self, pre_tokens: Sequence[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized to the executors with the job."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a .json, .model or .tiktoken file from ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _TOKENIZERS_BY_EXTENSION or not path.is_file():
            raise TonegaugeError(
                f"{path} is no tokenizer file; is {TOKENIZER_DIR_ENV_VAR} set?"
            )
        return cls(path.suffix, path.read_bytes())

    def load(self) -> BaseTokenizer:
        """Instantiate the tokenizer from the file contents."""
        return _TOKENIZERS_BY_EXTENSION[self.suffix](self.content)


class _HuggingFaceTokenizer:
    """Adapter for a ``tokenizers`` file. Each special token string counts as a single token."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on their neighbours are not supported"
            )
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        pre_tokenizer_config = json.loads(self._tokenizer.pre_tokenizer.__getstate__())
        self._is_byte_level = (
            self._tokenizer.normalizer is None
            and pre_tokenizer_config["type"] == "ByteLevel"
            and pre_tokenizer_config["use_regex"]
            and not pre_tokenizer_config["add_prefix_space"]
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)

    def pre_tokens(self, text: str) -> list[str]:
        parts = self._special.split(text)
        tokens = parts[1::2]
        for part in parts[::2]:
            tokens += (
                self._byte_level_split(part)
                if self._is_byte_level
                else self._split(part)
            )
        return tokens

    def count_pieces(self, pre_tokens: Sequence[str]) -> list[int]:
        if self._is_byte_level:
            encode = self._tokenizer.encode
            return [
                len(encode(token, add_special_tokens=False)) for token in pre_tokens
            ]
        tokenize = self._tokenizer.model.tokenize
        is_special = self._special.fullmatch
        return [
            1 if is_special(token) else len(tokenize(token)) for token in pre_tokens
        ]

    def _split(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            token for token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _byte_level_split(self, text: str) -> list[str]:
        """Split with the much faster regex, unless a Unicode version mismatch could affect it."""
        if text.isascii() or not _has_unassigned_code_points(text):
            return self._pattern.findall(text, concurrent=False)
        tokens_with_offsets = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in tokens_with_offsets]


class _TiktokenTokenizer:
    """Adapter for a ``tiktoken`` byte-level BPE rank file, without special tokens."""

    def __init__(self, content: bytes):
        import tiktoken

        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)

    def pre_tokens(self, text: str) -> list[str]:
        return (
            [text]
            if _has_unassigned_code_points(text)
            else self._pattern.findall(text, concurrent=False)
        )

    def count_pieces(self, pre_tokens: Sequence[str]) -> list[int]:
        return [len(self._encoding.encode_ordinary(token)) for token in pre_tokens]


class _SentencePieceTokenizer:
    """Adapter for a ``sentencepiece`` model whose pieces never span words (the default)."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        self._n_added_marks = self._model.normalize("a").count(WORD_BOUNDARY_MARKER)
        self._pattern = re.compile(
            f"{WORD_BOUNDARY_MARKER}*[^{WORD_BOUNDARY_MARKER}]+|{WORD_BOUNDARY_MARKER}+"
        )

    def pre_tokens(self, text: str) -> list[str]:
        return self._pattern.findall(self._model.normalize(text))

    def count_pieces(self, pre_tokens: Sequence[str]) -> list[int]:
        # The model re-adds the leading marker except on empty input; a lone marker is one piece.
        stripped_tokens = [token[self._n_added_marks :] for token in pre_tokens]
        return [max(len(self._model.encode(word)), 1) for word in stripped_tokens]


def _has_unassigned_code_points(text: str) -> bool:
    if text.replace("\n", "").isprintable():
        return False
    return any(unicodedata.category(character) == "Cn" for character in set(text))


_TOKENIZERS_BY_EXTENSION = {
    ".json": _HuggingFaceTokenizer,
    ".tiktoken": _TiktokenTokenizer,
    ".model": _SentencePieceTokenizer,
}
