"""Detection of licence names and notices using a positional index of their rarest words.

The first pass computes the document frequency of each licence word. The index then stores each template's highest-IDF
words (its anchors) and their positions. The second pass looks up only the anchors in each document: where their
relative positions match a template, the template is aligned there, its mandatory key phrases are verified word for
word, and the rest of it is scored. Neither pass shuffles text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickweir.llm.batches import (
    lengths_to_offsets,
    apply_batch_udf,
    prepare_workers,
    iter_slices,
)
from clickweir.llm.frames import text_or_empty, with_struct_fields
from clickweir.llm.license_templates import TEMPLATES, Template
from clickweir.llm.words import NOT_ALPHANUMERIC, Words

ANCHORS_PER_TEMPLATE = 3
# Maximum number of words inserted or deleted between the first key phrase and any other word of a notice.
MAX_POSITION_DRIFT = 8

_SCAN_SCHEMA = "struct<n_words long, matches array<struct<label string, template string, start long, score double>>>"
_OOV_ID = -1


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Add `n_words`, the word count of the full `text`, and `matches`, an array of `(label, template, start, score)`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. `start` is the word offset of the
    template's first key phrase. `score` is the IDF-weighted fraction of the template's words that match, so it is 1 for
    a licence name. Matches are sorted by start, with ties in the order of `templates`.

    Null and empty texts have no words or matches. All rows, including duplicates, are kept and count towards the IDF.
    Existing `n_words` and `matches` columns are replaced.
    """
    patterns, vocabulary = _compile_templates(templates)
    index = LicenseIndex(
        patterns, vocabulary, inverse_document_frequencies(docs, vocabulary), min_score
    )
    return with_struct_fields(
        docs,
        apply_batch_udf(docs.sparkSession, index.scan, text_or_empty(), _SCAN_SCHEMA),
    )


def inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each `vocabulary` word over all `docs`. Tasks emit one count per word and slice."""
    vocab_size = len(vocabulary)

    def count_documents(batches):
        for batch in batches:
            for texts in iter_slices(batch.column(0)):
                word_ids, offsets = _encode_words(texts, vocabulary)
                # Out-of-vocabulary words map to an extra last column, which also holds the total document count.
                present = np.zeros((len(texts), vocab_size + 1), bool)
                present[
                    np.repeat(np.arange(len(texts)), np.diff(offsets)), word_ids
                ] = True
                present[:, vocab_size] = True
                yield pa.record_batch(
                    {
                        "word": np.arange(vocab_size + 1),
                        "documents": present.sum(axis=0),
                    }
                )

    prepare_workers(docs.sparkSession)
    counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_documents, "word long, documents long"
    )
    totals = dict(counts.groupBy("word").sum("documents").collect())
    doc_freqs = np.array([totals.get(word, 0) for word in range(vocab_size + 1)])
    return np.log((doc_freqs[vocab_size] + 2) / (doc_freqs[:vocab_size] + 1))


@dataclass(frozen=True)
class Pattern:
    """A compiled template: its `words` as vocabulary ids, and the word positions of each of its key `phrases`."""

    template: Template
    words: np.ndarray
    phrases: list[np.ndarray]


class LicenseIndex:
    """Index of `(word, position)` postings for each template's rarest words. Its size depends only on the templates."""

    def __init__(
        self,
        patterns: list[Pattern],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self._patterns = patterns
        self._vocabulary = vocabulary
        self._idf = idf
        self._min_score = min_score
        self._margin = (
            max(len(pattern.words) for pattern in patterns) + MAX_POSITION_DRIFT
        )
        self.postings = [self._rarest(pattern) for pattern in patterns]
        self._is_anchor = np.zeros(len(vocabulary) + 1, bool)
        self._is_anchor[
            [word for postings in self.postings for word, _ in postings]
        ] = True

    def scan(self, texts: pa.Array) -> pa.StructArray:
        word_ids, offsets = _encode_words(texts, self._vocabulary)
        # All texts share one flat array, with enough padding that no match can span two texts.
        tokens = np.insert(word_ids, np.repeat(offsets, self._margin), _OOV_ID)
        text_starts = offsets[:-1] + self._margin * np.arange(1, len(offsets))
        anchor_idx = np.flatnonzero(self._is_anchor[tokens])
        anchors = tokens[anchor_idx]
        hits = []
        for pattern, postings in zip(self._patterns, self.postings):
            candidates = reduce(
                np.intersect1d,
                [anchor_idx[anchors == word] - position for word, position in postings],
            )
            hits.append(self._verified(pattern, tokens, candidates))
        pattern_idx = np.repeat(
            np.arange(len(hits)), [len(starts) for starts, _ in hits]
        )
        starts, scores = map(np.concatenate, zip(*hits))
        order = np.argsort(starts, kind="stable")
        pattern_idx, starts, scores = pattern_idx[order], starts[order], scores[order]
        text_idx = np.searchsorted(text_starts, starts, "right") - 1
        fields = {
            "label": pa.array(
                [pattern.template.label for pattern in self._patterns]
            ).take(pattern_idx),
            "template": pa.array(
                [pattern.template.name for pattern in self._patterns]
            ).take(pattern_idx),
            "start": starts - text_starts[text_idx],
            "score": scores,
        }
        match_offsets = lengths_to_offsets(
            np.bincount(text_idx, minlength=len(texts))
        ).astype(np.int32)
        matches = pa.ListArray.from_arrays(
            match_offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch(
            {"n_words": np.diff(offsets).astype(np.int64), "matches": matches}
        ).to_struct_array()

    def _rarest(self, pattern: Pattern) -> list[tuple[int, int]]:
        """Return postings for the highest-IDF words of the pattern's first key phrase.

        Every match contains that phrase, so the index has no false negatives.
        """
        positions = sorted(
            pattern.phrases[0], key=lambda position: -self._idf[pattern.words[position]]
        )
        return [
            (pattern.words[position], position)
            for position in positions[:ANCHORS_PER_TEMPLATE]
        ]

    def _verified(
        self, pattern: Pattern, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and scores of the alignments at `offsets` that match every key phrase and reach `min_score`."""

        def match_words(positions: np.ndarray, shift: int) -> np.ndarray:
            return (
                tokens[offsets[:, None] + (positions + shift)]
                == pattern.words[positions]
            )

        offsets = offsets[match_words(pattern.phrases[0], 0).all(axis=1)]
        shifts = range(-MAX_POSITION_DRIFT, MAX_POSITION_DRIFT + 1)
        for phrase in pattern.phrases[1:]:
            offsets = offsets[
                reduce(
                    np.logical_or,
                    (match_words(phrase, shift).all(axis=1) for shift in shifts),
                )
            ]
        present = reduce(
            np.logical_or,
            (match_words(np.arange(len(pattern.words)), shift) for shift in shifts),
        )
        weights = self._idf[pattern.words]
        scores = 1 - ~present @ weights / weights.sum()
        return (
            offsets[scores >= self._min_score] + pattern.phrases[0][0],
            scores[scores >= self._min_score],
        )


def _compile_templates(templates: Sequence[Template]) -> tuple[list[Pattern], pa.Array]:
    """Compile the templates into patterns and return them with the vocabulary that their word ids index into."""
    vocabulary = Words.of(
        pa.array([template.text for template in templates]), NOT_ALPHANUMERIC
    ).distinct
    patterns = []
    for template in templates:
        word_ids, offsets = _encode_words(
            pa.array(re.split(r"[][]", template.text)), vocabulary
        )
        phrases = [
            np.arange(start, end)
            for start, end in zip(offsets[1::2], offsets[2::2])
            if end > start
        ]
        if not phrases:
            raise ValueError(f"the template {template.name!r} has no key phrase")
        patterns.append(Pattern(template, word_ids, phrases))
    return patterns, vocabulary


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `vocabulary` index of every word in `texts` (`_OOV_ID` if absent), and each text's word offsets."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    vocab_ids = pc.index_in(words.distinct, vocabulary).fill_null(_OOV_ID).to_numpy()
    return vocab_ids[words.codes], words.bounds
