"""Split a batch of texts into dictionary-encoded words, so downstream work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clickweir.llm.batches import buffers, from_buffers

# The two sets of separator bytes used to split words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text `i` are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase ASCII letters and split on runs of the ASCII `separators`."""
        data, offsets = buffers(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = from_buffers(
            data.tobytes().translate(translation_table), offsets
        ).view(pa.large_string())
        word_lists = pc.ascii_split_whitespace(normalized)
        encoded = word_lists.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = word_lists.offsets.to_numpy()
        # Leading and trailing separators produce empty words, which must be dropped.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            bounds - np.searchsorted(empty_indices, bounds),
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    # The odd number nearest to 2 ** 64 divided by the golden ratio.
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))
