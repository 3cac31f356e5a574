"""Simple-8b: word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word are a selector, which specifies how many equal-width values are
packed into the other 60. A value wider than 60 bits is followed by an escape word holding its high
bits.

A stream is an array of words: the value count, the offset of each block and of the end, then the
encoded words. No word spans two blocks, so any range can be decoded from its blocks alone.
"""

import numpy as np

WORD_TYPE = np.dtype("<u8")
BLOCK_SIZE = 960

# Values per word, indexed by selector. The first encodes a run of zeros and the last is the escape.
_VALUES_PER_WORD = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
_SINGLE, _ESCAPE = 14, 15
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = (1 << _PAYLOAD_BITS) - 1


def encode(values: np.ndarray) -> np.ndarray:
    """Encode an array of unsigned integers as a Simple-8b stream."""
    padded = np.concatenate([values, np.zeros(-len(values) % BLOCK_SIZE, values.dtype)])
    best_selectors = _find_densest_selectors(padded.reshape(-1, BLOCK_SIZE)).ravel()
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        payload = np.zeros(len(word_indices), np.uint64)
        group_starts = starts[word_indices]
        for slot in range(_VALUES_PER_WORD[selector]):
            payload |= padded[slot:][group_starts].astype(
                np.uint64
            ) << slot * _bit_width(selector)
        words[word_indices] |= payload & _PAYLOAD_MASK

    high_bits = padded[starts].astype(np.uint64) >> _PAYLOAD_BITS
    overflow_indices = np.flatnonzero(high_bits)
    words = np.insert(
        words,
        overflow_indices + 1,
        high_bits[overflow_indices] | _ESCAPE << _PAYLOAD_BITS,
    )
    offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, BLOCK_SIZE))
    offsets += np.searchsorted(overflow_indices, offsets)
    return np.concatenate([np.append(len(values), offsets).astype(np.uint64), words])


def decode(stream: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, ignoring any words past the end of the stream."""
    count, offsets, encoded_words = _parts(stream)
    stop = count if stop is None else min(stop, count)
    first_block = min(start, stop) // BLOCK_SIZE
    words = encoded_words[offsets[first_block] : offsets[-(-stop // BLOCK_SIZE)]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _VALUES_PER_WORD[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        payload = words[word_indices] & _PAYLOAD_MASK
        group_starts = starts[word_indices]
        if selector == _ESCAPE:
            values[group_starts - 1] |= payload << _PAYLOAD_BITS
        for slot in range(_VALUES_PER_WORD[selector]):
            values[slot:][group_starts] = payload & (1 << _bit_width(selector)) - 1
            payload >>= _bit_width(selector)
    return values[start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE]


def split_streams(words: np.ndarray) -> list[np.ndarray]:
    """Split an array of concatenated streams into individual streams."""
    streams = []
    while len(words):
        _, offsets, _ = _parts(words)
        size = 1 + len(offsets) + int(offsets[-1])
        streams.append(words[:size])
        words = words[size:]
    return streams


def _parts(stream: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    count = int(stream[0])
    header_size = 2 + -(-count // BLOCK_SIZE)
    return count, stream[1:header_size], stream[header_size:]


def _bit_width(selector: int) -> int:
    return _PAYLOAD_BITS // int(_VALUES_PER_WORD[selector])


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in distinct_selectors
    ]


def _find_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(blocks.shape, _SINGLE, np.uint8)
    window_max = blocks
    for selector in reversed(range(_SINGLE)):
        step = _VALUES_PER_WORD[selector] - _VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < 1 << _bit_width(selector)
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find the start position of each word under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions += _VALUES_PER_WORD[selectors[positions]]
        positions = positions[positions % BLOCK_SIZE != 0]
    return np.flatnonzero(is_start)
