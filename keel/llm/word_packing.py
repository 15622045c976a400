"""Simple-8b coding of token ids: as many ids in each 64-bit word as fit.

The upper four bits of a word select a layout: how many ids it holds and how
many bits each takes; the lower sixty hold the ids, the first lowest.  Selector
0 is the escape for a number of over sixty bits: its word holds the place of
the whole number in a separate list.  Ids are packed in blocks, whose first
words are listed, so that all blocks, or any of them, decode at once with array
operations.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 128
# Ids in a word, by selector, and the bits each takes.  Selector 0 escapes.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
HEADER = struct.Struct("<4sIQQQ")  # mark, ids in a block, ids, words, escaped numbers
MARK = b"S8B1"


def _layouts(blocks: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The selector of a word that would start at each id.

    The fullest layout wins whose ids all fit; the last word of a block may
    hold fewer than its layout could.
    """
    place = np.arange(BLOCK, dtype=np.int16)
    left = length[:, None] - place
    chosen = np.zeros(blocks.shape, np.uint8)
    top = int(blocks.max(initial=0))
    for selector in range(len(COUNTS) - 1, 0, -1):
        limit = 1 << int(WIDTHS[selector])
        if top < limit:
            free = left
        else:  # how far it is to the next id that does not fit
            wide = np.where(blocks >= limit, place, BLOCK).astype(np.int16)
            free = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1] - place
        fits = (left > 0) & (free >= np.minimum(COUNTS[selector], left))
        if not fits.any():
            break  # narrower layouts hold none either
        chosen[fits] = selector
    return chosen


def pack(ids: np.ndarray) -> bytes:
    """The ids (whole numbers from 0 to 2**64 - 1) as a self-contained byte string."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(n_blocks * BLOCK + COUNTS.max(), np.uint64)
    padded[: len(ids)] = ids
    length = np.minimum(BLOCK, len(ids) - np.arange(n_blocks) * BLOCK)
    chosen = _layouts(padded[: n_blocks * BLOCK].reshape(n_blocks, BLOCK), length).ravel()
    # All blocks advance together, a word at a time.
    at, end = np.arange(n_blocks) * BLOCK, np.arange(n_blocks) * BLOCK + length
    starts = []
    while len(at):
        starts.append(at)
        at = at + COUNTS[chosen[at]]
        at, end = at[at < end], end[at < end]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    block_end = np.minimum((starts // BLOCK + 1) * BLOCK, len(ids))
    for selector in np.unique(selectors):
        of = np.flatnonzero(selectors == selector)
        if selector == 0:
            words[of] |= np.arange(len(of), dtype=np.uint64)
            continue
        for k in range(COUNTS[selector]):
            taken = starts[of] + k
            value = np.where(taken < block_end[of], padded[taken], np.uint64(0))
            words[of] |= value << np.uint64(k * WIDTHS[selector])
    escaped = padded[starts[selectors == 0]]
    first_words = np.searchsorted(starts, np.arange(n_blocks) * BLOCK).astype("<u4")
    header = HEADER.pack(MARK, BLOCK, len(ids), len(words), len(escaped))
    return b"".join((header, first_words.tobytes(), words.astype("<u8").tobytes(), escaped.astype("<u8").tobytes()))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from number ``first`` up to ``last``, exclusive (to the end by
    default).  Only the blocks that hold them are decoded."""
    mark, block, n_ids, n_words, n_escaped = HEADER.unpack_from(data)
    if mark != MARK:
        raise ValueError("not a packed run of ids")
    last = n_ids if last is None else min(last, n_ids)
    if first >= last:
        return np.zeros(0, np.uint64)
    n_blocks = -(-n_ids // block)
    first_words = np.append(np.frombuffer(data, "<u4", n_blocks, HEADER.size), np.uint32(n_words)).astype(np.int64)
    at = HEADER.size + 4 * n_blocks
    low, high = first // block, -(-last // block)
    words = np.frombuffer(data, "<u8", n_words, at)[first_words[low] : first_words[high]]
    escaped = np.frombuffer(data, "<u8", n_escaped, at + 8 * n_words)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # Each word's ids start after those of the words before it in its block.
    held = COUNTS[selectors]
    before = np.cumsum(held) - held
    opening = first_words[low:high] - first_words[low]
    of_block = np.repeat(np.arange(high - low), np.diff(first_words[low : high + 1]))
    starts = before - before[opening][of_block] + of_block * block
    out = np.zeros((high - low) * block + COUNTS.max(), np.uint64)
    for selector in np.unique(selectors):
        of = np.flatnonzero(selectors == selector)
        payload = words[of] & np.uint64((1 << 60) - 1)
        if selector == 0:
            out[starts[of]] = escaped[payload.astype(np.int64)]
            continue
        width = int(WIDTHS[selector])
        room = (starts[of] // block + 1) * block - starts[of]
        for k in range(COUNTS[selector]):
            inside = room > k
            out[starts[of][inside] + k] = (payload[inside] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out[first - low * block : last - low * block]
