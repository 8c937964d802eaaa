"""Word shingles for a batch of texts, encoded as 64-bit values so that likely rare shingles sort first."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweir.llm.words import WHITE_SPACE, Words, mix64, hash_words

# Long words tend to be rare, so a shingle's high bits decrease as its bytes per word increase. The rest hold its hash.
_LENGTH_BITS = 5
_LENGTH_STEPS_PER_BYTE = 2


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of `width` words for each text.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts, WHITE_SPACE)
    # Pad each text so that a short text still forms one shingle without spilling into the next text.
    codes = np.insert(words.codes, np.repeat(words.bounds[1:], width), -1)
    hashes = np.append(hash_words(words.distinct), np.uint64(0))[codes]
    lengths = np.append(pc.binary_length(words.distinct).to_numpy(), 0).astype(
        np.uint32
    )[codes]
    num_windows = len(codes) - width
    values = np.zeros(num_windows, np.uint64)
    shingle_bytes = np.zeros(num_windows, np.uint32)
    for offset in range(width):
        values = mix64(values + hashes[offset : offset + num_windows])
        shingle_bytes += lengths[offset : offset + num_windows]
    max_rank = (1 << _LENGTH_BITS) - 1
    length_rank = (
        max_rank - np.minimum(shingle_bytes * _LENGTH_STEPS_PER_BYTE // width, max_rank)
    ).astype(np.uint64)
    values = length_rank << np.uint64(64 - _LENGTH_BITS) | values >> np.uint64(
        _LENGTH_BITS
    )

    sets = []
    for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        padded_start = start + text_index * width
        shingles = np.sort(
            values[
                padded_start : padded_start + max(end - start - width + 1, end > start)
            ]
        )
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
        sets.append(
            np.delete(shingles, duplicate_indices)
            if len(duplicate_indices)
            else shingles
        )
    return sets
