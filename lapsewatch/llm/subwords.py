"""Feature hashing of texts into bags of words, word bigrams and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapsewatch.llm.texts import (
    Words,
    sizes_to_offsets,
    hash_strings,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

CHAR_NGRAM_SIZES = (3, 4, 5)

# Reserved slots: the end-of-text marker, and any word that repeats the previous word.
_END, _STUTTER = range(2)
_NUM_RESERVED_SLOTS = 2


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a batch of texts, computed once per distinct word.

    The features of word ``tokens[i]`` start at offset ``slot_bounds[tokens[i]]`` in ``slots``, and
    ``pair_slots[i]`` is the slot of its bigram with the previous word. Every text also has an
    end-of-text feature, so no bag is empty.
    """

    slots: np.ndarray
    slot_bounds: np.ndarray
    tokens: np.ndarray
    pair_slots: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_slots: int) -> "SubwordFeatures":
        """Hash the case-sensitive features of ``texts`` into ``n_slots`` slots."""
        words = Words.of(texts)
        vocabulary, tokens = words.distinct()
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = hash_strings(distinct_words)
        feature_hashes, feature_counts = _word_features(distinct_words, word_hashes)

        def to_slots(hashes: np.ndarray) -> np.ndarray:
            return (hashes % np.uint64(n_slots - _NUM_RESERVED_SLOTS)).view(
                np.int64
            ) + _NUM_RESERVED_SLOTS

        current = word_hashes[tokens]
        previous = np.concatenate([np.zeros(1, np.uint64), current])
        previous[words.bounds] = 0
        bigram_slots = to_slots(mix64(mix64(previous[:-1]) + current))
        bigram_slots[current == previous[:-1]] = _STUTTER
        return cls(
            to_slots(feature_hashes),
            sizes_to_offsets(feature_counts),
            tokens,
            bigram_slots,
            words.bounds,
        )

    def means(self, slot_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``slot_values`` over each text's features."""
        text_ids = offsets_to_segment_ids(self.text_bounds)
        n_texts = len(self.text_bounds) - 1
        word_sums = np.add.reduceat(
            slot_values[self.slots], self.slot_bounds[:-1], dtype=float
        )
        sums = np.bincount(
            text_ids, word_sums[self.tokens] + slot_values[self.pair_slots], n_texts
        )
        counts = np.bincount(
            text_ids, np.diff(self.slot_bounds)[self.tokens] + 1, n_texts
        )
        return (sums + slot_values[_END]) / (counts + 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct slots and their relative frequencies."""
        sizes = np.diff(self.slot_bounds)
        for text_slice in map(slice, self.text_bounds[:-1], self.text_bounds[1:]):
            tokens = self.tokens[text_slice]
            word_slots = self.slots[
                concat_ranges(self.slot_bounds[tokens], sizes[tokens])
            ]
            features = np.concatenate(
                [word_slots, self.pair_slots[text_slice], [_END]], dtype=np.int32
            )
            slots, counts = np.unique(features, return_counts=True)
            yield slots, (counts / len(features)).astype(np.float32)


def _word_features(
    words: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and n-gram hashes, grouped by word, and the feature count per word.

    Words are padded with a space on each side so that prefixes and suffixes get distinct n-grams.
    """
    max_ngram_size = max(CHAR_NGRAM_SIZES)
    padded_text = " " + b" ".join(words).decode() + " " * max_ngram_size
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    is_word_char = code_points != ord(" ")
    size = len(code_points) - max_ngram_size if len(words) else 0
    word_starts = np.flatnonzero(~is_word_char[:size])
    hashes = [np.zeros(size, np.uint64)]
    valid_masks = [~is_word_char[:size]]
    hashes[0][word_starts] = word_hashes
    ngram_hashes = mix64(code_points[:size])
    within_word = np.ones(size, bool)
    for offset in range(1, max_ngram_size):
        ngram_hashes = mix64(ngram_hashes + code_points[offset : offset + size])
        if offset + 1 in CHAR_NGRAM_SIZES:
            hashes.append(ngram_hashes)
            valid_masks.append(within_word)
        within_word = within_word & is_word_char[offset : offset + size]
    return np.column_stack(hashes)[np.column_stack(valid_masks)], np.add.reduceat(
        sum(valid_masks), word_starts
    )
