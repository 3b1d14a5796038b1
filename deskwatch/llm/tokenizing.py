"""Encode texts as token ids with a pretrained tokenizer."""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, compress, pairwise
from operator import eq
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from deskwatch.llm.arrays import lengths_to_offsets, concat_ranges
from deskwatch.llm.text import find_words, hash_words

# The word cache uses about 100 MB per Python worker and is reset when it is half full.
_TABLE_SLOTS = 1 << 22
_TABLE_ID_BYTES = 32 << 20
_WORDS_PER_CALL = 100
_PUNCTUATION = string.punctuation.encode()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file that is read on the driver and sent to the tasks.

    Args:
        end_id: token id appended to every text.
        by_word: tokenize each distinct word only once, which is several times faster. Only valid if
            the tokenizer drops whitespace, never merges across it, and splits letters from trailing
            punctuation.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._loaded: _CachingTokenizer | None = None
        self.id_count = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._end = np.array(end_id, self.id_type).tobytes()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's token ids followed by the end token, packed as ``id_type``."""
        if self._loaded is None:
            self._loaded = _CachingTokenizer(
                Tokenizer.from_str(self._definition), self.id_type
            )
        if self._by_word:
            return [ids + self._end for ids in self._loaded.word_by_word(texts)]
        return [self._loaded.whole(text).tobytes() + self._end for text in texts]


class _CachingTokenizer:
    """Tokenizer wrapper that caches the packed token ids of each word."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._table = _WordTable(1, id_type)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # An added token could be case-sensitive, or span letters and trailing punctuation.
        self._may_simplify = not any(token[0].isalpha() for token in added_tokens)
        normalizer = tokenizer.normalizer
        self._ignores_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )

        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def whole(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)

    def word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        joined, starts, lengths, offsets = find_words(texts)
        if not self._table.has_room_for(len(starts)):
            self._table = _WordTable(max(_TABLE_SLOTS, 2 * len(starts)), self._id_type)
        table = self._table
        slots = table.slots_of(hash_words(joined, starts, lengths))
        cache_misses = table.first_unknown(slots)
        spans = zip(starts[cache_misses].tolist(), lengths[cache_misses].tolist())
        self._learn(
            [joined[start : start + length] for start, length in spans],
            slots[cache_misses],
            table,
        )
        return table.ids_of(slots, offsets)

    def _learn(
        self, words: list[bytes], slots: np.ndarray, table: "_WordTable"
    ) -> None:
        canonical_forms = list(map(self._respelled, words))
        is_irregular = np.array([form is None for form in canonical_forms], bool)
        is_canonical = np.array(list(map(eq, words, canonical_forms)), bool)
        irregular_words, canonical_words = (
            compress(words, mask.tolist()) for mask in (is_irregular, is_canonical)
        )
        table.remember(
            slots[is_irregular],
            (self.whole(word).tobytes() for word in irregular_words),
        )
        encoded_batches = map(self._each_of, batched(canonical_words, _WORDS_PER_CALL))
        table.remember(slots[is_canonical], chain.from_iterable(encoded_batches))
        is_variant = ~(is_irregular | is_canonical)
        if variants := list(compress(canonical_forms, is_variant.tolist())):
            table.remember(slots[is_variant], self.word_by_word(variants))

    def _respelled(self, word: bytes) -> bytes | None:
        """Normalize a word's case and split off trailing punctuation, or return None if unsafe."""
        stem = word.rstrip(_PUNCTUATION)
        if not (
            self._may_simplify
            and (stem.isalpha() or stem.decode(errors="replace").isalpha())
        ):
            return None
        letters = stem.lower() if self._ignores_case else stem
        if len(stem) == len(word):
            return letters
        # Only ASCII letters are guaranteed to remain letters after normalization.
        return letters + b" " + word[len(stem) :] if stem[-1:].isalpha() else None

    def _each_of(self, stems: Sequence[bytes]) -> Iterator[bytes]:
        """Tokenize stems in one call, or individually if the tokens do not mark each word's end."""
        ids = self.whole(b" ".join(stems))
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        if len(ends) != len(stems):
            return (self.whole(stem).tobytes() for stem in stems)
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise([0, *ends.tolist()]))


class _WordTable:
    """Vectorized open-addressing hash table that maps 64-bit word hashes to token ids."""

    def __init__(self, size: int, id_type: np.dtype):
        self._hashes = np.zeros(size, np.uint64)
        self._spans = np.full((size, 2), -1, np.int32)
        self._ids = bytearray()
        self._id_type = id_type
        self._used = 0

    def has_room_for(self, word_count: int) -> bool:
        capacity = len(self._hashes)
        return (
            2 * max(self._used, word_count) <= capacity
            and len(self._ids) < _TABLE_ID_BYTES
        )

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash, inserting new hashes by linear probing."""
        stored_hashes = self._hashes
        slots = ((hashes >> 32) * len(stored_hashes) >> 32).view(np.int64)
        pending = np.flatnonzero(stored_hashes[slots] != hashes)
        while len(pending):
            insertable = pending[stored_hashes[slots[pending]] == 0]
            stored_hashes[slots[insertable]] = hashes[insertable]
            pending = pending[stored_hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(stored_hashes)
        return slots

    def first_unknown(self, slots: np.ndarray) -> np.ndarray:
        """Return the first index in ``slots`` of each distinct slot with no cached token ids."""
        uncached = np.flatnonzero(self._spans[slots, 0] < 0)
        return uncached[np.unique(slots[uncached], return_index=True)[1]]

    def remember(self, slots: np.ndarray, packed: Iterable[bytes]) -> None:
        packed = list(packed)
        id_offsets = (
            len(self._ids) + lengths_to_offsets(list(map(len, packed)))
        ) // self._id_type.itemsize
        self._spans[slots] = np.column_stack([id_offsets[:-1], np.diff(id_offsets)])
        self._ids += b"".join(packed)
        self._used += len(slots)

    def ids_of(self, slots: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Return the packed token ids of the words between each pair of consecutive offsets."""
        starts, counts = self._spans.take(slots, axis=0).T
        packed = np.frombuffer(self._ids, self._id_type)[
            concat_ranges(starts, counts)
        ].tobytes()
        byte_offsets = lengths_to_offsets(counts)[offsets] * self._id_type.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]
