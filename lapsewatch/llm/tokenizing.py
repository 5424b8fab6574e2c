"""Text tokenization using a vocabulary file that must be readable from every executor."""

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapsewatch.llm.texts import Words, to_binary_array, to_bytes_and_offsets

_MAX_CACHE_BYTES = 48 << 20

# The tokenizer's per-string overhead exceeds the cost of encoding a word, so uncached words are
# batched into one string, each followed by this separator, which does not occur in ordinary text.
_SEPARATOR = "\x01"
_WORDS_PER_STRING = 128


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Encodes texts to token ids using a ``tokenizers`` file, without adding special tokens.

    A tokenizer that marks word ends, ignores case and drops whitespace encodes each word
    independently. In that case ids are cached per word and only cache misses are tokenized, which
    is several times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core, so disable the tokenizer's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.record_batch(
            {"word": pa.array([], pa.large_binary()), "ids": self._encode_each([])}
        )
        marks_word_ends = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        normalizes_and_splits = self._ids(" Ab,\t\n\v\f\rc. ") == sum(
            map(self._ids, ["ab", *",c."]), []
        )
        self._divider = self._ids(_SEPARATOR)
        self._goes_by_words = (
            marks_word_ends and normalizes_and_splits and len(self._divider) == 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by the total."""
        if not self._goes_by_words:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = Words.of(texts)
        vocabulary, word_indices = words.distinct()
        pieces = _normalize_words(vocabulary)
        distinct_pieces, piece_indices = pieces.distinct()
        ids_per_piece = self._look_up(distinct_pieces).take(piece_indices)
        ids_per_word = pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(pieces.bounds), ids_per_piece.values
        )
        encoded = ids_per_word.take(word_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new ones while the cache has room."""
        vocab_indices = pc.index_in(self._remembered["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        ids = pa.concat_arrays(
            [
                self._remembered["ids"].filter(vocab_indices.is_valid()),
                new_entries["ids"],
            ]
        )
        if self._remembered.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = pa.concat_batches([self._remembered, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, binary_words: pa.Array) -> pa.ListArray:
        words = binary_words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        strings = (
            f" {_SEPARATOR} ".join([*words[start : start + _WORDS_PER_STRING], ""])
            for start in range(0, len(words), _WORDS_PER_STRING)
        )
        ids = self._encode_each(strings).values.to_numpy()
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        offsets = np.append(0, separator_indices - np.arange(len(words)))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.delete(ids, separator_indices)
        )

    def _encode_each(self, strings: Iterable[str]) -> pa.ListArray:
        return pa.array(map(self._ids, strings), pa.list_(pa.uint32()))

    def _ids(self, string: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[
            0
        ].ids


def _normalize_words(words: pa.Array) -> Words:
    """Normalize ``Word,`` to ``word`` and ``,`` so that fewer distinct strings need encoding."""
    data, offsets = to_bytes_and_offsets(words)
    chars = np.frombuffer(data, np.uint8).copy()
    is_lower = (ord("a") <= chars) & (chars <= ord("z"))
    is_upper = (ord("A") <= chars) & (chars <= ord("Z"))
    has_multiple_bytes = np.diff(offsets) > 1
    first_indices = offsets[:-1][has_multiple_bytes]
    last_indices = offsets[1:][has_multiple_bytes] - 1
    chars[first_indices[is_upper[first_indices] & is_lower[first_indices + 1]]] += ord(
        "a"
    ) - ord("A")
    split_points = last_indices[
        np.isin(chars[last_indices], list(b".,")) & is_lower[last_indices - 1]
    ]
    piece_offsets = np.sort(np.concatenate([offsets, split_points]))
    return Words(
        to_binary_array(chars, piece_offsets), np.searchsorted(piece_offsets, offsets)
    )


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """Return the encoder for ``path``, cached per Python worker and reused across tasks."""
    return TextEncoder(path)
