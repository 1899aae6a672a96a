"""Finding and hashing the words of many texts at once, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# Arrays with an entry per byte or word stay within the processor's cache at about this much text.
CHUNK_BYTES = 2**19

# The constants of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of several texts, as byte ranges of `data`, where each text ends in a newline.

    Text `i` starts at byte `origins[i]` and owns the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.origins)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        octets = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(octets[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skip = 8 * (concat_aranges(further) + 1)
        tails = (
            octets[self.starts[word] + skip]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
        )
        hashes[long] += hash_sequences(mix64(tails), further)
        return hashes + lengths.view(np.uint64) * _STEP


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """The values of a binary column in order, in lists of about `size` bytes. Null is empty."""
    chunk, held = [], 0
    for value in texts:
        chunk.append(value.as_py() or b"")
        held += len(chunk[-1]) + 1
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a newline after each, and where each of them starts and the last one ends."""
    return b"\n".join([*texts, b""]), offsets([len(text) + 1 for text in texts])


def split_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Words:
    """The runs of bytes between `separators`, which include the newline, with A-Z in lower case."""
    data, origins = concat_texts(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return Words(data.lower(), origins, edges[0::2].copy(), edges[1::2].copy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_sequences(
    hashes: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Cut `hashes` into sequences of the given positive lengths, and hash each, order included."""
    places = (concat_aranges(lengths) + (seed << 32) + 1).view(np.uint64)
    return np.add.reduceat(mix64(hashes ^ (places * _STEP)), offsets(lengths)[:-1])


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every run of `width` consecutive `hashes`, order included, by doubling shorter runs."""
    windows = hashes ^ mix64(np.array([seed], np.uint64))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        windows = mix64(windows[:-step]) + windows[step:]
        covered = covered + step
    return windows


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Running totals that start at zero: [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Count up to each length in turn: [2, 3] gives [0, 1, 0, 1, 2]."""
    totals = offsets(lengths)
    return np.arange(totals[-1]) - np.repeat(totals[:-1], lengths)


def merge_ranges(ranges: Sequence[Sequence[int]]) -> list[list[int]]:
    """Sort half-open ranges, and unite those that overlap or touch."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_ranges(
    text: bytes, ranges: Sequence[Sequence[int]]
) -> tuple[bytes, list[dict[str, int]]]:
    """`text` without the sorted, disjoint byte `ranges`, and those ranges in code points.

    The white space around a cut shrinks to one character: a newline if it held one, else a space.
    None is left where a cut reaches the start or the end of the text.
    """
    kept, spans, position, points = [], [], 0, 0
    for start, end in ranges:
        kept.append(text[position:start])
        first = points + _count_code_points(kept[-1])
        position = end
        points = first + _count_code_points(text[start:end])
        spans.append({"start": first, "end": points})
    kept.append(text[position:])

    result = bytearray(kept[0])
    for part in kept[1:]:
        rest = part.lstrip()
        line_break = b"\n" in part[: len(part) - len(rest)]
        while result[-1:].isspace():
            line_break |= result.pop() == ord("\n")
        if result:
            result += b"\n" if line_break else b" "
        result += rest
    return bytes(result.rstrip() if ranges and not kept[-1].strip() else result), spans


def _count_code_points(text: bytes) -> int:
    return len(text.decode(errors="replace"))
