"""Byte-pair encoding as a deterministic finite-state transducer that emits token counts.

A state is the text read since the last final token boundary, one that later input cannot change. A
transition reads one character and emits the number of tokens it finalizes. Long inputs are split
into chunks, each chunk becomes a map from entry state to exit state and count, and a prefix scan
composes the maps (Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).
"""

import math
import mmap
from collections.abc import Mapping
from functools import lru_cache
from itertools import accumulate

import numpy as np

from footfall.llm.arrays import find

CHUNK_SYMBOLS = 128
CHUNKS_PER_BATCH = 4096
WARMUP_SYMBOLS = 16
MAX_STATES = 1 << 18

# Symbols below this represent characters that never merge; the symbol value is the token count.
FIRST_LETTER = 5
END_OF_TEXT = 0

_START = 1
_UNUSED = 0
_COUNT_BITS = 10


class Transducer:
    """A BPE transducer that applies the highest-scoring merge first, and the leftmost on ties.

    The full machine has far more states than real texts visit, so transitions are compiled lazily
    and the transition table is reset once it exceeds `max_states`.
    """

    def __init__(self, scores: Mapping[str, float], max_states: int = MAX_STATES):
        self.letters = sorted(
            {letter for piece in scores if len(piece) > 1 for letter in piece}
        )
        self._scores = scores
        self._max_states = max_states
        self._openings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._token_ends = lru_cache(maxsize=1 << 17)(self._merge)
        self._clear()

    def emitted(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at the end of each row of symbols, read in order."""
        totals = np.empty(len(chunks), dtype=np.int64)
        offset = 0
        pending = ""
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            if len(self._pending) > self._max_states:
                self._clear()
            rows = slice(start, start + CHUNKS_PER_BATCH)
            entries, exits, counts = self._state_maps(
                chunks[rows], self._state(pending)
            )
            lanes, running_counts = compose_prefixes(entries, exits, counts)
            totals[rows] = offset + running_counts
            offset = offset + running_counts[-1]
            pending = self._pending[exits[lanes[-1], -1]]
        return totals

    def _state_maps(self, chunks: np.ndarray, initial_state: int) -> np.ndarray:
        """Compute entry states, exit states and token counts, each indexed by lane and chunk.

        The first lane predicts each chunk's entry state from the preceding symbols. Lanes are added
        until every exit state of a chunk is also an entry state of the next chunk.
        """
        warmup_symbols = np.roll(chunks[:, -WARMUP_SYMBOLS:], 1, axis=0)
        predicted_states, _ = self._run(np.full(len(chunks), _START), warmup_symbols)
        predicted_states[0] = initial_state
        lanes, entries = [], predicted_states
        while (active := np.flatnonzero(entries)).size:
            exits = np.zeros_like(entries)
            counts = np.zeros_like(entries)
            exits[active], counts[active] = self._run(entries[active], chunks[active])
            lanes.append((entries, exits, counts))
            known_entries = np.array([lane[0] for lane in lanes])
            entries = np.append(_UNUSED, exits[:-1])
            entries[(known_entries == entries).any(axis=0)] = _UNUSED
            if len(lanes) > 1:
                entries = _propagate_state_corrections(entries, predicted_states)
                entries[(known_entries == entries).any(axis=0)] = _UNUSED
        return np.array(lanes).swapaxes(0, 1)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all `chunks` in lockstep and return their exit states and token counts."""
        counts = np.zeros(len(states), dtype=np.uint32)
        for symbols in chunks.T.astype(np.int64, order="C"):
            transitions = self._table.take(symbols * self._table.shape[1] + states)
            if not transitions.all():
                missing = np.flatnonzero(transitions == 0)
                for state, symbol in set(
                    zip(states[missing].tolist(), symbols[missing].tolist())
                ):
                    self._compile(state, symbol)
                transitions[missing] = self._table[symbols[missing], states[missing]]
            counts += transitions & ((1 << _COUNT_BITS) - 1)
            states = transitions >> _COUNT_BITS
        return states.astype(np.int64), counts

    def _compile(self, state: int, symbol: int) -> None:
        """Compute one transition and store it in the table.

        For any continuation, some token starts at a position where the remaining text is a prefix
        of a vocabulary piece. Token boundaries shared by all of those cases are final.
        """
        text = self._pending[state]
        if symbol < FIRST_LETTER:
            pending = ""
            count = self._token_ends(text).bit_count() + symbol
        else:
            text += self.letters[symbol - FIRST_LETTER]
            final_ends = 0 if text in self._openings else self._token_ends(text)
            for start in range(1, len(text)):
                if final_ends and text[start:] in self._openings:
                    final_ends &= self._token_ends(text[:start])
            pending = text[final_ends.bit_length() :]
            count = final_ends.bit_count()
        if count >> _COUNT_BITS:
            raise OverflowError(
                "the vocabulary lets one character settle too many tokens"
            )
        transition = self._state(pending) << _COUNT_BITS | count
        self._table[symbol, state] = transition

    def _merge(self, text: str) -> int:
        """Encode a short text and return a bitmask with bit `i` set if a token ends at char `i`."""
        get_score, tokens = self._scores.get, list(text)
        merge_scores = [
            get_score(text[pos : pos + 2], -math.inf) for pos in range(len(text) - 1)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            pos = merge_scores.index(best_score)
            tokens[pos] += tokens.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(
                    tokens[pos - 1] + tokens[pos], -math.inf
                )
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(tokens[pos] + tokens[pos + 1], -math.inf)
        return sum(1 << (end - 1) for end in accumulate(map(len, tokens)))

    def _state(self, pending: str) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            if state == self._table.shape[1]:
                self._table = np.pad(self._table, ((0, 0), (0, state // 4)))
        return state

    def _clear(self) -> None:
        # Mapped pages are allocated on first write, so rows for unseen letters use no memory.
        shape = FIRST_LETTER + len(self.letters), self._max_states * 5 // 4 + 64
        buffer = mmap.mmap(-1, 4 * math.prod(shape), access=mmap.ACCESS_COPY)
        self._table = np.frombuffer(buffer, np.uint32).reshape(shape)
        self._states, self._pending = {"": _START}, ["", ""]


def _propagate_state_corrections(
    entries: np.ndarray, predicted_states: np.ndarray
) -> np.ndarray:
    """Propagate each corrected entry state to all chunks with the same predicted state.

    Long repetitive inputs cause the same misprediction in many chunks.
    """
    mispredicted = np.flatnonzero(entries)
    mispredicted = mispredicted[np.argsort(predicted_states[mispredicted])]
    matched, match_indices = find(predicted_states[mispredicted], predicted_states)
    corrections = np.zeros_like(entries)
    corrections[matched] = entries[mispredicted[match_indices]]
    return np.where(entries, entries, corrections)


def compose_prefixes(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected lane and cumulative token count for each chunk, starting in lane 0.

    Uses a Hillis-Steele scan: each step doubles the number of chunks that each map covers.
    """
    next_entries = np.roll(entries, -1, axis=1)
    next_lanes = np.array(
        [(next_entries == lane_exits).argmax(axis=0) for lane_exits in exits]
    )
    counts, chunk_indices, stride = counts.copy(), np.arange(counts.shape[1]), 1
    while stride < len(chunk_indices):
        successors = next_lanes[:, :-stride], chunk_indices[stride:]
        counts[:, stride:], next_lanes[:, stride:] = (
            counts[:, :-stride] + counts[successors],
            next_lanes[successors],
        )
        stride *= 2
    return np.append(0, next_lanes[0, :-1]), counts[0]
