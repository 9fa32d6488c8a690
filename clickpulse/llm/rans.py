"""A range asymmetric numeral system with a static table, over blocks that decode independently.

Each block holds ``STEPS`` rows of ``LANES`` symbols. Every lane has a state of its own and all lanes
of all blocks take a step at once, so one array operation codes a symbol of each. States stay in
[2**31, 2**63); where one would leave that range, its lower 32 bits go to the output. The blocks' words
lie one after the other, so the number of words of each block and its lanes' states are all a reader
needs to start there.
"""

from __future__ import annotations

import numpy as np

LANES = 32
STEPS = 256
BLOCK = LANES * STEPS
BITS = 20  # frequencies of a table add up to 2**BITS
LOW = np.uint64(1 << 31)


def frequency_table(data: np.ndarray) -> np.ndarray:
    """A frequency for each symbol from 0 to the largest in ``data``: near its share, 1 at least, and 0
    where it does not occur. There may be up to 2**BITS different symbols."""
    counts = np.bincount(data)
    spare = (1 << BITS) - np.count_nonzero(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << BITS} different symbols")
    frequencies = (counts > 0) + np.floor(counts / len(data) * spare).astype(np.int64)
    frequencies[np.argmax(frequencies)] += (1 << BITS) - frequencies.sum()
    return frequencies


def _starts(frequencies: np.ndarray) -> np.ndarray:
    return np.cumsum(frequencies) - frequencies


def encode(data: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words (32 bits each) of all blocks of ``data``, the number of words of each block and the
    states that its lanes start decoding with. The last block is filled up with the commonest symbol."""
    blocks = -(-len(data) // BLOCK)
    symbols = np.full(blocks * BLOCK, np.argmax(frequencies), np.int64)
    symbols[:len(data)] = data
    symbols = symbols.reshape(blocks, STEPS, LANES)
    starts, frequencies = _starts(frequencies).astype(np.uint64), frequencies.astype(np.uint64)
    words, given = np.empty(symbols.shape, "<u4"), np.empty(symbols.shape, bool)
    state = np.full((blocks, LANES), LOW)
    for step in reversed(range(STEPS)):
        frequency = frequencies[symbols[:, step]]
        given[:, step] = full = state >= frequency << np.uint64(63 - BITS)
        words[:, step] = state & np.uint64(0xFFFFFFFF)
        state = np.where(full, state >> np.uint64(32), state)
        times, rest = np.divmod(state, frequency)
        state = (times << np.uint64(BITS)) + rest + starts[symbols[:, step]]
    return words[given], given.sum((1, 2)), state


def decode(words: np.ndarray, sizes: np.ndarray, states: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The symbols of the blocks whose words, numbers of words and starting states are given."""
    blocks = len(sizes)
    symbol_at = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
    starts, frequencies = _starts(frequencies).astype(np.uint64), frequencies.astype(np.uint64)
    symbols = np.empty((blocks, STEPS, LANES), "<u4")
    state = states.reshape(blocks, LANES).astype(np.uint64)
    next_word = np.cumsum(sizes) - sizes
    for step in range(STEPS):
        slot = state & np.uint64((1 << BITS) - 1)
        symbols[:, step] = symbol = symbol_at[slot]
        state = frequencies[symbol] * (state >> np.uint64(BITS)) + slot - starts[symbol]
        short = state < LOW
        taken = np.cumsum(short, axis=1)
        more = words[(next_word[:, None] + taken - 1)[short]]
        state[short] = (state[short] << np.uint64(32)) | more
        next_word += taken[:, -1]
    if (state != LOW).any():
        raise ValueError("damaged block: decoding did not end where encoding began")
    return symbols.ravel()
