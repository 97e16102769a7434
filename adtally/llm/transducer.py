"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A token sequence is the encoding of its text if and only if every adjacent pair is (Berglund, Martens and
van der Merwe, "Constructing a BPE tokenization DFA", 2024). An automaton can therefore speculate on token
boundaries and validate each token against the previous one. A *hypothesis* (speculative state) consists of a node
in the token trie, the previous token, and the number of tokens not yet emitted. Each deterministic state is the
set of active hypotheses, as in Mohri's determinization of weighted automata (1997).

The state space is too large to enumerate, so transitions are compiled lazily on first use.
"""

import numpy as np

from adtally.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    reduce_runs,
    to_binary,
)

# Input symbols are byte values, with WORD_END_OFFSET added to the last byte of each pre-tokenized piece.
WORD_END_OFFSET = 256
NUM_SYMBOLS = 2 * WORD_END_OFFSET

CHUNK_SYMBOLS = 64
LOOK_BACK = 16
PORTION_SYMBOLS = 3 << 19
MAX_STATES = 400_000
TABLE_BITS = 21

_SPECULATIVE_STATE_DTYPE = np.dtype(
    [("node", "<i4"), ("before", "<i4"), ("owed", "<i2")]
)
_KEY, _TARGET, _EMITTED, _TOKEN = range(4)
_NO_MERGE_RANK = np.iinfo(np.int32).max
_START_STATE = 0


class _PositionIndex:
    """Looks up the positions of integer keys in a fixed array using binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def of(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query in the original array, or -1 if absent."""
        sorted_idx = self._keys.searchsorted(queries)
        return np.where(self._keys[sorted_idx] == queries, self._order[sorted_idx], -1)


class Vocabulary:
    """A tokenizer's token trie and merge rules.

    ``symbol_tokens`` maps each symbol to its token id; ``merges`` lists ``(left, right, merged)`` in priority order.
    """

    def __init__(self, symbol_tokens: list[int], merges: list[tuple[int, int, int]]):
        token_to_symbols = {
            token: (symbol,) for symbol, token in enumerate(symbol_tokens)
        }
        for left, right, merged in merges:
            if (
                merged in token_to_symbols
                or left not in token_to_symbols
                or right not in token_to_symbols
            ):
                raise ValueError(
                    "Each token must come from one merge of earlier tokens"
                )
            token_to_symbols[merged] = token_to_symbols[left] + token_to_symbols[right]

        edges, terminal_nodes = {}, []
        for symbols in token_to_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * NUM_SYMBOLS + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = _PositionIndex(edge_keys := np.array(list(edges)))
        self.has_children = np.isin(np.arange(len(edges) + 1), edge_keys // NUM_SYMBOLS)
        self.token_at = np.full(len(edges) + 1, -1)
        self.token_at[terminal_nodes] = list(token_to_symbols)

        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.lengths, self._left, self._right, self._made_at = np.full(
            (4, max(token_to_symbols) + 1), -1
        )
        self.lengths[list(token_to_symbols)] = [
            len(symbols) for symbols in token_to_symbols.values()
        ]
        self._left[merged], self._right[merged], self._made_at[merged] = (
            left,
            right,
            np.arange(len(merges)),
        )
        self._merges = _PositionIndex(left << 32 | right)
        if not self._stay_apart(left, right, np.arange(len(merges))).all():
            raise ValueError("Each token must be the encoding of its own text")

    def child(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the trie child for each node and symbol, or 0 if there is no such edge."""
        return self._edges.of(nodes.astype(np.int64) * NUM_SYMBOLS + symbols) + 1

    def may_follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to the same two tokens. Any token may follow -1."""
        allowed = before < 0
        pair_idx = np.flatnonzero(~allowed)
        allowed[pair_idx] = self._stay_apart(
            before[pair_idx].astype(np.int64),
            tokens[pair_idx],
            np.full(len(pair_idx), _NO_MERGE_RANK),
        )
        return allowed

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of tokens stays separate under all merges ranked below ``rank_limit``.

        Undoes both tokens' merges in reverse order, checking for a higher-priority merge across the token boundary.
        """
        is_separate = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_rank = self._merges.of(left << 32 | right)
            would_merge = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_separate[pair_idx[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            # When the same merge applies at two positions, the leftmost is applied first.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~would_merge & (right >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_separate


class Transducer:
    """A lazily compiled transducer. Transitions are cached in a fixed-size table and recompiled if evicted."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def transduce(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the cumulative emitted token count and the last token of the prefix ending there."""
        emitted, tokens = np.empty((2, len(symbols)), np.int32)
        state = _START_STATE
        for start in range(0, len(symbols), PORTION_SYMBOLS):
            if len(self._guesses) > MAX_STATES:
                packed_state = self._guesses[state]
                self._forget()
                (state,) = self._number([packed_state])
            batch = slice(start, start + PORTION_SYMBOLS)
            state, emitted[batch], tokens[batch] = self._transduce_chunks(
                state, symbols[batch]
            )
            emitted[batch] += emitted[start - 1] if start else 0
        return emitted, tokens

    def _transduce_chunks(
        self, state: int, symbols: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Run all chunks speculatively, then select each chunk's correct run with a prefix scan over the state maps."""
        chunks = np.pad(
            symbols, (0, -len(symbols) % CHUNK_SYMBOLS), constant_values=WORD_END_OFFSET
        ).reshape(-1, CHUNK_SYMBOLS)
        entries, exits, emitted, tokens = self._possible_runs(state, chunks)

        order = np.argsort(entries)
        chunk_ids = entries >> 32
        slots = np.empty_like(order)
        slots[order] = concat_ranges(0, np.bincount(chunk_ids))
        runs, targets, counts = np.zeros((3, len(chunks), slots.max() + 1), np.int64)
        runs[chunk_ids, slots] = np.arange(len(entries))
        targets[chunk_ids, slots] = slots[
            order.take(np.searchsorted(entries, exits, sorter=order), mode="clip")
        ]
        counts[chunk_ids, slots] = emitted.sum(axis=1)

        targets, counts = compose_prefixes(targets, counts)
        selected_runs = runs[np.arange(len(chunks)), np.append(0, targets[:-1, 0])]
        cumulative_counts = np.append(0, counts[:-1, 0])[:, None] + emitted[
            selected_runs
        ].cumsum(axis=1)
        state = int(exits[selected_runs[-1]] & 0xFFFFFFFF)
        return (
            state,
            cumulative_counts.ravel()[: len(symbols)],
            tokens[selected_runs].ravel()[: len(symbols)],
        )

    def _possible_runs(self, state: int, chunks: np.ndarray) -> list[np.ndarray]:
        """Run each chunk from a predicted entry state, then from every other exit state of the previous chunk's runs.

        A run's entry and exit are encoded as ``chunk << 32 | state``.
        """
        predicted_states, _, _ = self._run(
            np.full(len(chunks) - 1, _START_STATE), chunks[:-1, -LOOK_BACK:]
        )
        entries = np.arange(len(chunks)) << 32 | np.append(state, predicted_states)
        runs, visited = [], entries
        while len(entries):
            chunk_ids = entries >> 32
            states, emitted, tokens = self._run(entries & 0xFFFFFFFF, chunks[chunk_ids])
            exits = (chunk_ids + 1) << 32 | states
            runs.append((entries, exits, emitted, tokens))
            entries = np.setdiff1d(exits[chunk_ids + 1 < len(chunks)], visited)
            visited = np.append(visited, entries)
        return [np.concatenate(parts) for parts in zip(*runs, strict=True)]

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emitted, tokens = np.empty((2, *chunks.T.shape), np.int32)
        for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            keys = states * NUM_SYMBOLS + symbols
            transitions = self._table.take(_hash_to_slot(keys), axis=0)
            if len(cache_misses := np.flatnonzero(transitions[:, _KEY] != keys)):
                missing_keys, inverse = np.unique(
                    keys[cache_misses], return_inverse=True
                )
                self._table[_hash_to_slot(missing_keys)] = compiled = self._compile(
                    missing_keys
                )
                transitions[cache_misses] = compiled[inverse]
            states, emitted[step], tokens[step] = (
                transitions[:, _TARGET],
                transitions[:, _EMITTED],
                transitions[:, _TOKEN],
            )
        return states, emitted.T, tokens.T

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        """Build the transition table rows for keys of the form ``state * NUM_SYMBOLS + symbol``."""
        vocabulary = self._vocabulary
        states, symbols = np.divmod(keys, NUM_SYMBOLS)
        packed_states = [self._guesses[state] for state in states.tolist()]
        hypotheses = np.frombuffer(b"".join(packed_states), _SPECULATIVE_STATE_DTYPE)
        transition_ids = run_ids(
            np.fromiter(map(len, packed_states), np.int64)
            // _SPECULATIVE_STATE_DTYPE.itemsize
        )
        nodes = vocabulary.child(hypotheses["node"], symbols[transition_ids])

        # A text has a unique encoding, so exactly one hypothesis per transition completes a valid token.
        completed = np.flatnonzero(vocabulary.token_at[nodes] >= 0)
        completed = completed[
            vocabulary.may_follow(
                hypotheses["before"][completed], vocabulary.token_at[nodes[completed]]
            )
        ]
        tokens = vocabulary.token_at[nodes[completed]]

        active = np.flatnonzero((nodes > 0) & vocabulary.has_children[nodes])
        sizes = np.bincount(transition_ids[active], minlength=len(keys)) + 1
        carried_idx = np.arange(len(active)) + transition_ids[active]
        new_idx = lengths_to_offsets(sizes)[1:] - 1
        successors = np.zeros(sizes.sum(), _SPECULATIVE_STATE_DTYPE)
        successors["node"][carried_idx] = nodes[active]
        successors["before"][carried_idx], successors["owed"][carried_idx] = (
            hypotheses["before"][active],
            hypotheses["owed"][active],
        )
        successors["before"][new_idx], successors["owed"][new_idx] = (
            np.where(symbols < WORD_END_OFFSET, tokens, -1),
            hypotheses["owed"][completed] + 1,
        )
        emitted = reduce_runs(np.minimum, successors["owed"], sizes)
        successors["owed"] -= np.repeat(emitted, sizes)
        targets = self._number(
            to_binary(successors, sizes).to_numpy(zero_copy_only=False)
        )
        return np.column_stack([keys, targets, emitted, tokens])

    def _number(self, packed_states: list[bytes]) -> list[int]:
        state_ids = []
        for packed_state in packed_states:
            state_ids.append(self._numbers.setdefault(packed_state, len(self._guesses)))
            if state_ids[-1] == len(self._guesses):
                self._guesses.append(packed_state)
        return state_ids

    def _forget(self) -> None:
        self._guesses = [np.array((0, -1, 0), _SPECULATIVE_STATE_DTYPE).tobytes()]
        self._numbers = {self._guesses[_START_STATE]: _START_STATE}
        self._table = np.full((1 << TABLE_BITS, 4), -1, np.int32)


def compose_prefixes(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's map from entry state to exit state and token count with those of all preceding chunks.

    Uses a Hillis-Steele inclusive scan: each pass doubles the number of chunks that a map covers.
    """
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        intermediate_states = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_states, axis=1
        )
        targets[stride:] = np.take_along_axis(
            targets[stride:], intermediate_states, axis=1
        )
        stride *= 2
    return targets, counts


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> (64 - TABLE_BITS)).view(
        np.int64
    )
