"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. The tasks work on blocks of about 131,000
characters, so memory does not follow the number of rows in a batch. A longer text is cut
at white space and its word hashes are put together again.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

BLOCK_CHARS = 1 << 17
SHINGLE_WORDS = 5

_U = np.uint64
_RATIO = 0x9E3779B97F4A7C15
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)
_WHITE = " \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits of the result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the ratio and of its inverse, as far as a block has needed them."""

    up = _powers(_RATIO, 1 << 12)
    down = _powers(_RATIO_INVERSE, 1 << 12)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_RATIO, 2 * n), _powers(_RATIO_INVERSE, 2 * n)
        return cls.up[:n], cls.down[:n]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def lower_ascii(chars: np.ndarray) -> np.ndarray:
    return chars + np.uint32(32) * ((chars - np.uint32(65)) <= 25)


def is_white(chars: np.ndarray) -> np.ndarray:
    return (chars == 32) | ((chars - np.uint32(9)) <= 4)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of characters; equal spans have equal hashes wherever they stand."""
    up, down = _Powers.upto(len(chars) + 1)
    total = np.zeros(len(chars) + 1, dtype=_U)
    np.cumsum((chars.astype(_U) + _U(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def pieces(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only before white space."""
    at = 0
    while len(text) - at > size:
        cut = min((i for c in _WHITE if (i := text.find(c, at + size)) >= 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def cut_texts(
    texts: Sequence[str | None], cut: Callable[[str], Iterator[str]] = pieces
) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts in turn, and the place at which those of each text begin.

    Places have one more entry than there are texts. A null text is one empty piece.
    """
    parts, places = [], [0]
    for text in texts:
        parts += cut(text or "")
        places.append(len(parts))
    return parts, np.array(places)


def blocks(texts: Sequence[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``size`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > size:
            yield start, i
            start, held = i, 0
        held += len(text or "") + 1
    if start < len(texts):
        yield start, len(texts)


def _hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    chars = lower_ascii(code_points(text))
    starts, ends = runs(~is_white(chars))
    return span_hashes(chars, starts, ends), starts


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the offset at which each text begins.

    Offsets have one more entry than there are texts. A null text has no words.
    """
    if len(texts) == 1 and texts[0] and len(texts[0]) > BLOCK_CHARS:
        hashes = np.concatenate([_hashes(piece)[0] for piece in pieces(texts[0])])
        return hashes, np.array([0, len(hashes)])
    hashes, starts = _hashes("\n".join(t or "" for t in texts))
    bounds = np.cumsum([0] + [len(t or "") + 1 for t in texts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in order; of the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype=_U)
    for k in range(width):
        out = out * _U(_RATIO) + words[k : k + n]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_words(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and its word hashes, worked out a block of texts at a time."""
    for start, end in blocks(texts):
        hashes, offsets = word_hashes(texts[start:end])
        for i in range(start, end):
            yield i, hashes[offsets[i - start] : offsets[i - start + 1]]
