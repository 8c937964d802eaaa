"""A byte-level BPE vocabulary that splits text into pre-tokens and merges their bytes into tokens."""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from clickweir.llm.batches import buffers, from_buffers
from clickweir.llm.words import WHITE_SPACE

DEFAULT_FILE = "byte_bpe_50k.json"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
SENTENCE_PUNCTUATION = b",.;:!?"

CACHE_MAX_ENTRIES = 650_000
CACHE_MAX_KEY_BYTES = 32

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)
_NO_SYMBOL = -1
_BLANK, _SOLID, _ALPHANUMERIC, _MARK = 1, 2, 4, 8


@dataclass(frozen=True)
class Vocabulary:
    """Holds token `strings` by id, `merges` as `(left id, right id, merged id)` by rank, and special token ids."""

    strings: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        decoded = {
            i: bytes(map(byte_decoder.get, token))
            for token, i in ids.items()
            if token.encode() not in specials
        }
        decoded |= {i: string for string, i in specials.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [decoded.get(i, b"") for i in range(max(decoded) + 1)], merges, specials
        )

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids, in O(n log n).

        The bytes form a doubly linked list of symbols. A priority queue holds the mergeable adjacent pairs,
        ordered by rank and then position. Entries invalidated by an earlier merge are skipped.
        """
        get_rank, merges = self._ranks.get, self.merges
        # The trailing sentinel also precedes the first symbol, through index -1.
        symbols = [*map(self._byte_ids.__getitem__, pre_token), _NO_SYMBOL]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols) - 1))
        queue = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            left_id, right_id, merged_id = merges[rank]
            right = next_index[left]
            if symbols[left] != left_id or symbols[right] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, _NO_SYMBOL
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (rank := get_rank((symbols[before], merged_id))) is not None:
                heappush(queue, (rank, before))
            if (rank := get_rank((merged_id, symbols[after]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def pre_tokens(self, fragment: bytes) -> list[bytes]:
        """Split text into pre-tokens: special tokens, words, numbers and punctuation. Merges never span pre-tokens."""
        pieces = []
        for i, part in enumerate(self._special_pattern.split(fragment)):
            text = part.decode(errors="replace")
            if i % 2 or text.removeprefix(" ").isalpha():
                pieces.append(part)
            else:
                # Which characters count as letters depends on the Unicode version, so defer to `tokenizers`.
                pieces += [
                    text[start:end].encode()
                    for _, (start, end) in _PRE_TOKENIZER.pre_tokenize_str(text)
                ]
        return pieces

    def fragments(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Split a batch of texts wherever two adjacent bytes guarantee a pre-token boundary.

        The fragments are mostly single words, and tokenizing them separately is equivalent to tokenizing the full text.
        Returns the distinct fragments, each fragment's index into them, and the offsets of each text's fragments.
        """
        data, offsets = buffers(texts)
        flags = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        space, non_space, alnum, punctuation = (
            flags & flag != 0 for flag in (_BLANK, _SOLID, _ALPHANUMERIC, _MARK)
        )
        non_space[offsets[offsets < len(data)]] = False
        last_space = space[:-1] & non_space[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (last_space & (data[:-1] != ord(" "))) | (
            alnum[:-1] & punctuation[1:]
        )
        is_boundary[:-2] |= last_space
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        encoded = from_buffers(data, starts).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices,
            np.searchsorted(starts, offsets),
        )

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = {
            string[0]: i for i, string in enumerate(self.strings) if len(string) == 1
        }
        return [ids[byte] for byte in range(256)]

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Lookup table of per-byte flags: whitespace, unambiguous non-whitespace, alphanumeric and punctuation."""
        ambiguous = (
            WHITE_SPACE
            + MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(special[0] for special in self.specials)
        )
        punctuation = set(SENTENCE_PUNCTUATION).difference(*self.specials)
        return bytes(
            _BLANK * (byte in WHITE_SPACE)
            + _SOLID * (byte not in ambiguous)
            + _ALPHANUMERIC * bytes([byte]).isalnum()
            + _MARK * (byte in punctuation)
            for byte in range(256)
        )


class BoundedCache(dict):
    """Caches results for short fragments. The cache is cleared when full to bound memory use."""

    def __init__(self, entries: int = CACHE_MAX_ENTRIES) -> None:
        self._entries = entries

    def results(
        self, fragments: Sequence[bytes], compute: Callable[[bytes], object]
    ) -> list:
        """Return the result for each of the distinct `fragments`, calling `compute` on cache misses."""
        values = list(map(self.get, fragments))
        for i in [i for i, value in enumerate(values) if value is None]:
            fragment = fragments[i]
            values[i] = compute(fragment)
            if len(self) >= self._entries:
                self.clear()
            if len(fragment) <= CACHE_MAX_KEY_BYTES:
                self[fragment] = values[i]
        return values


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files back to bytes.

    Printable non-space bytes are written as themselves, and the rest are assigned code points in order from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or merge options is supported"
        )
    for token in config["added_tokens"]:
        if (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} holds or depends on white space"
            )
