"""Pre-tokenization: splitting text into spans that encode the same way regardless of context.

A few hundred thousand distinct pre-tokens cover 90% of a corpus, so each is encoded once and then
looked up. Each tokenizer in `tokenizer_files` reports whether these splits are safe for it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chalkmart.llm.buffers import (
    to_byte_buffer,
    concat_segments,
    from_byte_buffer,
    sum_segments,
)

# Unicode whitespace, plus the SentencePiece space marker.
_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\u2581"
)
_PUNCTUATION = b"\n!,.:;?"

_SPACE_CODES = np.array([int.from_bytes(space.encode()) for space in _SPACES])
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_SPACE_LAST_BYTE = np.isin(np.arange(256), _SPACE_CODES & 0xFF)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded texts: `codes[bounds[i]:bounds[i + 1]]` indexes `distinct` for text `i`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, allow_split: bool = True) -> "PreTokens":
        """Split texts before each run of spaces and between an ASCII letter and punctuation.

        If `allow_split` is False, each non-empty text is a single pre-token.
        """
        content, offsets = to_byte_buffer(texts)
        is_start = np.zeros(len(content) + 1, bool)
        if allow_split:
            is_start[_split_offsets(content)] = True
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = from_byte_buffer(content, starts).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct pre-token."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's pre-tokens, given one value per distinct pre-token."""
        return sum_segments(values[self.codes], self.bounds)

    def join(self, values: pa.Array) -> pa.Array:
        """Concatenate over each text's pre-tokens, given one byte string per distinct pre-token."""
        return concat_segments(values.take(self.codes), self.bounds)


def splits_any_token(tokens: list[str]) -> bool:
    """Return whether pre-tokenization splits any of these tokens, making it impossible to emit."""
    return bool((np.diff(PreTokens.of(pa.array(tokens, pa.string())).bounds) > 1).any())


def _split_offsets(content: np.ndarray) -> np.ndarray:
    is_punct = np.frombuffer(content.tobytes().translate(_IS_PUNCTUATION), bool)
    punct_offsets = np.flatnonzero(is_punct[1:]) + 1
    space_offsets = np.flatnonzero(content[1:] == ord(" ")) + 1
    follows_space = _IS_SPACE_LAST_BYTE[content[space_offsets - 1]]
    follows_space[np.flatnonzero(follows_space)] = _follows_space(
        content, space_offsets[follows_space]
    )
    return np.concatenate(
        [
            punct_offsets[_IS_LETTER[content[punct_offsets - 1]]],
            space_offsets[~follows_space],
        ]
    )


def _follows_space(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each offset is preceded by a whitespace character (1 to 3 UTF-8 bytes)."""
    found = np.zeros(len(offsets), bool)
    code = np.zeros(len(offsets), np.int64)
    for lookback in range(3):
        code |= (
            content.take(offsets - lookback - 1, mode="clip").astype(np.int64)
            << 8 * lookback
        )
        found |= np.isin(code, _SPACE_CODES)
    return found
