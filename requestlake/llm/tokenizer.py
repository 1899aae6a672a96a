"""A byte-pair tokenizer from a published rank file, in a form that travels with tasks."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pattern by which byte-level vocabularies of this kind split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging is quadratic in the length of a word, so long texts are encoded a stretch at a time.
_CHUNK_CHARS = 2**14


@dataclass(frozen=True)
class Tokenizer:
    """Merge ranks and a split pattern. The first id after the ranks marks the end of a text."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a rank file; by default the standard one in the folder that `TOKENIZER_DIR` names.

        Only the machine that starts the job needs the file.
        """
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(f"name a rank file, or set {TOKENIZER_DIR_ENV_VAR}")
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        return len(self.ranks)

    def encoder(self) -> Callable[[str | None], Iterator[list[int]]]:
        """A function that gives the ids of a whole text and its end mark, in lists of bounded size.

        Null is empty. Only a run of over 16,384 characters without a break between words gets other
        ids than it would in one piece; they still decode to the same text.
        """
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str | None) -> Iterator[list[int]]:
            yield from map(encoding.encode_ordinary, _stretches(text or ""))
            yield [self.end_of_text]

        return encode


def _stretches(text: str) -> Iterator[str]:
    """Cut between the end of a word and white space, where no token can reach across."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        stretch = text[start : start + _CHUNK_CHARS]
        last_space = max(stretch.rfind(" "), stretch.rfind("\n"), 0)
        stretch = stretch[:last_space].rstrip() or stretch
        yield stretch
        start += len(stretch)
    yield text[start:]
