"""Tokenize a batch of texts into words without creating a Python object per word."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tunemart.llm.arrays import hash_all, hash_pairs, lengths_to_offsets

# Table for ``bytes.translate``: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word offsets into the concatenated bytes of several texts, plus each text's word count."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> Self:
        """Split texts on ASCII whitespace."""
        parts = [b"", *texts]
        # Pad the buffer so that an eight-byte read at the start of any word stays in bounds.
        data = b" ".join([*parts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = lengths_to_offsets([len(part) + 1 for part in parts])[1:]
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_starts)))

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        prefix_lengths = np.minimum(self.ends - self.starts, size)
        return self._eight_bytes(self.starts) & _LOW_BYTE_MASKS[prefix_lengths]

    def hashes(self) -> np.ndarray:
        """Return a fast per-word hash for feature hashing. To compare words, use :func:`hash_words`."""
        lengths = self.ends - self.starts
        hashes = hash_pairs(self.beginnings(8), lengths.view(np.uint64))
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = hash_pairs(
            hashes[over_8_bytes], self._eight_bytes(self.ends[over_8_bytes] - 8)
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        slices = map(
            slice,
            self.starts[over_16_bytes].tolist(),
            self.ends[over_16_bytes].tolist(),
        )
        hashes[over_16_bytes] = hash_all(map(self.data.__getitem__, slices))
        return hashes

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def _eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]


def hash_words(texts: Iterable[bytes], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH3 hash of every word in the texts, and each text's word count."""
    words = TokenizedTexts.of(texts)
    encoded = words.to_arrow().dictionary_encode()
    dictionary_hashes = hash_all(
        encoded.dictionary.to_numpy(zero_copy_only=False), seed
    )
    return dictionary_hashes[encoded.indices.to_numpy()], words.counts
