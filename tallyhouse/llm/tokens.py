"""Tokenization of texts into little-endian unsigned 32-bit token ids."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.large_list(pa.uint32())

# These limits bound per-task memory usage and do not affect the token ids.
_BYTES_AT_ONCE = 2**22
_BYTES_PER_TOKENIZER_CALL = 2**16
_REMEMBERED_WORDS = 1_500_000

# Latin letters whose lowercase form is stable across Unicode versions, and trailing punctuation.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = "[.,;:!?]"


def _chunk_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``size`` bytes without splitting any text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        texts[start:end] for start, end in itertools.pairwise([*starts, len(texts)])
    )


class TokenEncoder:
    """Encode texts with a ``tokenizers`` vocabulary, appending an end-of-document id to each.

    ``name`` is the tokenizer's JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``. The
    loaded tokenizer is sent to the executors, so they do not need the file.
    """

    def __init__(self, name: str, end_id: int, folder: str | None = None):
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], TOKEN_DTYPE).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids followed by the end id. Null texts are treated as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in _chunk_texts(
            texts.cast(pa.large_string()).fill_null(""), _BYTES_AT_ONCE
        ):
            id_lists = self._id_lists(chunk)
            ids = id_lists.values.to_numpy().astype(TOKEN_DTYPE, copy=False)
            for start, end in itertools.pairwise(id_lists.offsets.to_numpy()):
                yield ids[start:end].tobytes() + self._end
            # The worker is reused across tasks, and Arrow would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], _ID_LIST_TYPE)]
        for chunk in _chunk_texts(texts, _BYTES_PER_TOKENIZER_CALL):
            strings = chunk.to_numpy(zero_copy_only=False)
            encoded_chunks.append(
                pa.array([self._ids(text) for text in strings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode_words`` to the distinct words and concatenate the ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.values.dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.LargeListArray.from_arrays(
        ids.offsets.take(word_lists.offsets), ids.values
    )


class UncasedWordEncoder(TokenEncoder):
    """A ``TokenEncoder`` that caches ids per word to produce the same output several times faster.

    Suitable for tokenizers that lowercase, drop whitespace and encode letter runs independently.
    """

    def __init__(self, name: str, end_id: int, folder: str | None = None):
        super().__init__(name, end_id, folder)
        self._words = pa.array([], pa.large_string())
        self._ids_of_words = pa.array([], _ID_LIST_TYPE)

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, self._without_variants)

    def _without_variants(self, words: pa.Array) -> pa.Array:
        """Encode ``Word,`` as ``word`` and ``,``. More complex words are not normalised."""
        is_simple = pc.match_substring_regex(words, f"^{_LETTERS}+{_PUNCTUATION}*$")
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words), f"{_PUNCTUATION}+$", r" \0"
        )
        return _encode_by_word(pc.if_else(is_simple, normalised, words), self._recall)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        # Build the hash table on the input words rather than the cache to keep it small.
        word_indices = pc.index_in(self._words, words)
        positions = np.full(len(words), -1)
        positions[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        is_cache_miss = positions < 0
        new_words = words.filter(is_cache_miss)
        positions[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids_of_words, super()._id_lists(new_words)])
        # Frequent words appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS]
        self._ids_of_words = ids[:_REMEMBERED_WORDS]
        return ids.take(positions)

    def _ids(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha() and text.islower():
            return [token.id for token in self._tokenizer.model.tokenize(text)]
        return super()._ids(text)
