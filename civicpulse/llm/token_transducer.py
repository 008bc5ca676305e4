"""A BPE tokenizer compiled to a deterministic finite-state transducer.

The transducer reads the bytes of a word and annotates each transition with
the number of tokens it emits, so counting tokens needs no merging at all.

How a state is built: a token sequence is the BPE encoding of its text exactly
if every two neighbours stay apart when they are encoded together. After a
prefix of a word the encoding is therefore known up to tokens still in
progress. A state holds, for each place where such a token may have begun, the
trie node reached, the complete token before it and the token count up to
there, relative to the encoding of the whole prefix. Two prefixes with the same
future share a state. Transitions are compiled when text first needs them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from civicpulse.llm.bpe_tables import MergeTables, merge_tables

ENDS = 256  # added to a byte that ends its word
BIAS = 64  # keeps packed emissions positive: a later byte can undo tokens


class TokenTransducer:
    """Lazily compiled transducer; ``table[state, symbol]`` packs next state and emission."""

    def __init__(self, tables: MergeTables, max_states: int = 1 << 18):
        self.max_states = max_states
        self._rank = {(a, b): r for r, (a, b) in enumerate(zip(tables.lefts.tolist(), tables.rights.tolist()))}
        never = len(tables.merged)
        n = len(tables.vocab)
        split: dict[int, tuple[int, int, int]] = {
            t: (a, b, r)
            for r, (a, b, t) in enumerate(zip(tables.lefts.tolist(), tables.rights.tolist(), tables.merged.tolist()))
        }
        # Pieces seen at a token's right (left) edge while it is merged, with the rank that ends each.
        self._right_edge: list[tuple] = [()] * n
        self._left_edge: list[tuple] = [()] * n
        ids = sorted({*tables.inner.tolist(), *tables.last.tolist()}) + tables.merged.tolist()
        spelled: dict[int, tuple[int, ...]] = {}
        for b in range(256):
            spelled[int(tables.inner[b])] = (b,)
            spelled[int(tables.last[b])] = (b + ENDS,)
        for t in ids:
            if t in split:
                a, b, r = split[t]
                spelled[t] = spelled[a] + spelled[b]
                self._right_edge[t] = (*((x, min(d, r)) for x, d in self._right_edge[b]), (t, never))
                self._left_edge[t] = (*((x, min(d, r)) for x, d in self._left_edge[a]), (t, never))
            else:
                self._right_edge[t] = self._left_edge[t] = ((t, never),)
        # Trie over spellings; a node maps a symbol to (node, token or -1).
        self._trie: list[dict[int, list[int]]] = [{}]
        for t in ids:
            if t in split and not self._apart(split[t][0], split[t][1], split[t][2]):
                continue  # other merges go first, so this token never forms
            node = 0
            for s in spelled[t]:
                step = self._trie[node].setdefault(s, [-1, -1])
                if step[0] < 0:
                    step[0] = len(self._trie)
                    self._trie.append({})
                node, found = step[0], step
            found[1] = t
        self._apart_seen: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget the compiled states; they come back as text needs them."""
        self._states: list[tuple] = [((0, -1, 0),)]
        self._number = {self._states[0]: 0}
        self._column = np.full(512, -1, np.int64)
        self._columns = 0
        self.table = np.full((1 << 10, 64), -1, np.int32)

    def _apart(self, a: int, b: int, below: int | None = None) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when their text is encoded as one.

        They do unless pieces at the touching edges merge before either piece is
        used up; between equal merges the left one goes first. ``below`` ignores
        merges from that rank on.
        """
        for x, x_ends in self._right_edge[a]:
            for y, y_ends in self._left_edge[b]:
                r = self._rank.get((x, y))
                if r is not None and r < x_ends and r <= y_ends and (below is None or r < below):
                    return False
        return True

    def _fits(self, a: int, b: int) -> bool:
        if a < 0:
            return True
        known = self._apart_seen.get((a, b))
        if known is None:
            known = self._apart_seen[a, b] = self._apart(a, b)
        return known

    def _step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """The state after ``symbol`` and the tokens emitted on the way."""
        open_tokens, done = [], None
        for node, before, count in state:
            step = self._trie[node].get(symbol)
            if step is None:
                continue
            child, token = step
            if token >= 0 and self._fits(before, token):
                done = (token, count + 1)
            if self._trie[child]:
                open_tokens.append((child, before, count))
        token, emitted = done
        if symbol >= ENDS:
            return self._states[0], emitted
        return (*((n, b, c - emitted) for n, b, c in open_tokens), (0, token, 0)), emitted

    def columns(self, symbols: np.ndarray) -> np.ndarray:
        """Table columns of symbols; new symbols get the next free column."""
        for s in np.flatnonzero((np.bincount(symbols, minlength=512) > 0) & (self._column < 0)):
            self._column[s] = self._columns
            self._columns += 1
        if self._columns > self.table.shape[1]:
            wider = np.full((len(self.table), self._columns + 32), -1, np.int32)
            wider[:, : self.table.shape[1]] = self.table
            self.table = wider
        return self._column[symbols]

    def compile(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Fill in the transitions of (state, symbol) pairs."""
        for state, symbol in set(zip(states.tolist(), symbols.tolist())):
            target, emitted = self._step(self._states[state], symbol)
            number = self._number.get(target)
            if number is None:
                number = self._number[target] = len(self._states)
                self._states.append(target)
                if number >= len(self.table):
                    self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
            self.table[state, self._column[symbol]] = number * 2 * BIAS + emitted + BIAS

    def emissions(self, symbols: np.ndarray, chunk: int = 128) -> np.ndarray:
        """Tokens emitted at each symbol of a stream of whole words.

        The stream is cut into chunks that run side by side. A chunk's state map
        is constant once it holds the end of a word, since every word starts in
        state 0; so all chunks run at once from their first word on. The scan then
        hands each chunk its predecessor's final state for the bytes before that
        word. Only words longer than a chunk need further rounds.
        """
        n = len(symbols)
        if n == 0:
            return np.zeros(0, np.int32)
        if len(self._states) > self.max_states:
            self.reset()
        count = -(-n // chunk)
        padded = np.zeros(count * chunk, np.int64)
        padded[:n] = self.columns(symbols)
        grid = np.ascontiguousarray(padded.reshape(count, chunk).T)
        raw = np.zeros(count * chunk, np.int64)
        raw[:n] = symbols
        begins = np.zeros(count * chunk, bool)
        begins[0] = True
        begins[1:n] = symbols[:-1] >= ENDS
        begins = begins.reshape(count, chunk)
        head = np.where(begins.any(1), begins.argmax(1), chunk)
        size = np.full(count, chunk)
        size[-1] = n - (count - 1) * chunk
        raw = np.ascontiguousarray(raw.reshape(count, chunk).T)
        out = np.zeros((chunk, count), np.int32)

        def run(which: np.ndarray, state: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            for j in range(int(start.min()), int(stop.max())):
                on = np.flatnonzero((start <= j) & (j < stop))
                at, column = which[on], grid[j, which[on]]
                step = self.table[state[on], column]
                missing = step < 0
                if missing.any():
                    self.compile(state[on][missing], raw[j, at[missing]])
                    step = self.table[state[on], column]
                state[on] = step // (2 * BIAS)
                out[j, at] = step % (2 * BIAS) - BIAS
            return state

        final = run(np.arange(count), np.zeros(count, np.int64), head, size)
        known, waiting = head < chunk, head > 0
        while waiting.any():
            ready = np.flatnonzero(waiting & np.concatenate([[True], known[:-1]]))
            through = head[ready] == chunk
            stop = np.minimum(head[ready], size[ready])
            left = run(ready, final[ready - 1], np.zeros(len(ready), np.int64), stop)
            final[ready[through]] = left[through]
            known[ready] = True
            waiting[ready] = False
        return out.T.reshape(-1)[:n]


@lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """The transducer of a tokenizer file, kept for the life of the Python process."""
    return TokenTransducer(merge_tables(path))
