"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paylake.llm.batches import binary_slices, lengths_to_offsets

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text to encode per batch. Working memory is about 20 times this.
BATCH_BYTES = 6 * 2**20

_DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MAX_KNOWN_PIECES = 2**20
_MAX_CACHE_BYTES = 2**24
_PIECES_PER_CALL = 1024
_SPACES, _PUNCTUATION = " \n", ".,!?;:"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: the end-of-text id and a vocabulary file accessible to every executor."""

    end_id: int
    vocabulary: str = field(default_factory=default_vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-null ``texts``, appending ``end_id`` to each text."""
        ids, offsets = _get_encoder(self.vocabulary)(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _FullTextEncoder:
    """Encoder that tokenizes each text in full, without caching."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _CachingEncoder:
    """Encoder that caches token ids per distinct word. Output matches :class:`_FullTextEncoder`.

    Texts are split at guaranteed token boundaries of a byte-level tokenizer. The pieces are looked
    up in a bounded cache, and only cache misses are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int32)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether caching is safe: no token can span a split or depend on text beyond it."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens_are_safe = not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(_SPACES + _PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and added_tokens_are_safe
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_utf8_buffers(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        cache_indices = self._look_up(binary_slices(data, split_offsets))
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        gather_indices = np.repeat((starts - offsets[:-1]).astype(np.int32), lengths)
        gather_indices += np.arange(len(gather_indices), dtype=np.int32)
        return (
            self._ids[gather_indices],
            offsets[np.searchsorted(split_offsets, text_offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        self._forget_rare_pieces()
        num_cached = len(self._pieces)
        # Dictionary encoding orders values by first appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        ids, lengths = self._tokenize(
            encoded.dictionary[num_cached:].cast(pa.string()).to_pylist()
        )
        ends = self._offsets[-1] + np.cumsum(lengths, dtype=np.int32)
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, ends
        )
        self._pieces = encoded.dictionary
        return encoded.indices[num_cached:].to_numpy()

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(pieces), np.int32)
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths[start : start + len(batch)] = np.bincount(
                encoded.word_ids, minlength=len(batch)
            )
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths

    def _forget_rare_pieces(self) -> None:
        """Evict the newer half of the cache until it is within its size limits.

        Frequent pieces tend to appear early, so the older half is kept.
        """
        while (
            len(self._pieces) > _MAX_KNOWN_PIECES
            or self._pieces.nbytes > _MAX_CACHE_BYTES
        ):
            self._pieces = self._pieces[: len(self._pieces) // 2]
            self._offsets = self._offsets[: len(self._pieces) + 1]
            self._ids = self._ids[: self._offsets[-1]]


@cache
def _get_encoder(vocabulary: str) -> _CachingEncoder | _FullTextEncoder:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingEncoder(tokenizer)
        if _CachingEncoder.suits(tokenizer)
        else _FullTextEncoder(tokenizer)
    )


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text, word-to-space and letter-to-punctuation boundaries."""
    candidates = (
        np.flatnonzero(_byte_mask(data[2:], (_SPACES + _PUNCTUATION).encode())) + 2
    )
    previous_bytes = data[candidates - 1]
    may_follow_unicode_space = (previous_bytes >= 0x80) & _byte_mask(
        data[candidates - 2], _WIDE_SPACE_BYTES
    )
    is_safe = np.where(
        _byte_mask(data[candidates], _SPACES.encode()),
        (previous_bytes > ord(" ")) & ~may_follow_unicode_space,
        _byte_mask(previous_bytes, string.ascii_letters.encode()),
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates[is_safe]] = is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    table = bytes(value in target_bytes for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
