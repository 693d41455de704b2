"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state that accepts any sequence of symbols and applies a gadget for each
merge (u, v) in turn: add an arc uv wherever u then v can be read, and redirect the u arcs to a copy of
their target state that has no v arc. Every word then matches exactly one path, which is its tokenization.

All arcs with the same label share a target state, so the transition table only records which arcs exist.
"""

from collections import deque
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# With fewer active words than this (e.g. one very long run of letters), a scalar loop is faster than vectorizing.
_SMALL_BATCH_WORDS = 8
_TRANSITION_CACHE_SIZE = 2**16


class SharedPageTable:
    """A large copy-on-write table whose rows are modified copies of earlier rows and share unchanged pages."""

    def __init__(
        self, n_columns: int, page_bits: int, max_rows: int, max_edits: int, dtype: type
    ):
        self._bits = page_bits
        self._rows = np.zeros((max_rows, (n_columns >> page_bits) + 1), np.int32)
        self._pages = np.zeros((3 * max_edits + 1, 1 << page_bits), dtype)
        self._page_numbers = {self._pages[0].tobytes(): 0}

    def __getitem__(
        self, index: tuple[np.ndarray | int, np.ndarray | int]
    ) -> np.ndarray:
        row, column = index
        return self._pages[
            self._rows[row, column >> self._bits], column & (1 << self._bits) - 1
        ]

    def copy_row(self, source: int, target: int) -> None:
        """Copy row ``source`` to row ``target``, sharing its pages."""
        self._rows[target] = self._rows[source]

    def fill(self, row: int, start: int, end: int, value: int) -> None:
        """Set columns ``[start, end)`` of ``row`` to ``value``."""
        for slot in range(start >> self._bits, (end - 1 >> self._bits) + 1):
            page = self._pages[self._rows[row, slot]].copy()
            page_start = slot << self._bits
            page[max(start - page_start, 0) : end - page_start] = value
            page_number = self._page_numbers.setdefault(
                page.tobytes(), len(self._page_numbers)
            )
            self._pages[page_number], self._rows[row, slot] = page, page_number

    def freeze(self, rows: np.ndarray | slice = slice(None)) -> "SharedPageTable":
        """Finalize the table, keeping only the given rows. It must not be modified afterwards."""
        self._rows, self._pages = (
            self._rows[rows],
            self._pages[: len(self._page_numbers)].copy(),
        )
        del self._page_numbers
        return self


class TokenAutomaton:
    """The tokenization DFA for ``merges`` over ``symbols``. ``labels`` lists its arc labels, symbols first."""

    def __init__(self, symbols: Sequence[str], merges: Sequence[tuple[str, str]]):
        self.labels = [*symbols, *(left + right for left, right in merges)]
        label_ids = {label: label_id for label_id, label in enumerate(self.labels)}
        merge_pairs = {
            merged: (label_ids.get(u, merged), label_ids.get(v, merged))
            for merged, (u, v) in enumerate(merges, len(symbols))
        }
        if len(label_ids) < len(self.labels) or any(
            max(pair) >= merged for merged, pair in merge_pairs.items()
        ):
            raise ValueError(
                "Each merge must make a new token out of symbols or the tokens of earlier merges."
            )
        self._index_spellings(
            self._apply_gadgets(len(symbols), merge_pairs), len(symbols)
        )

    def paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``offsets`` and return the flat label IDs and their per-word offsets.

        All words advance in lockstep, one symbol at a time. Of the labels that end at a symbol, exactly
        one has an arc from the state the word was in at that label's start position.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        last_label, state = np.zeros((2, len(symbols) + 1), np.int32)
        node = np.zeros(len(starts), np.int32)
        for depth, n_words in enumerate(
            len(starts) - np.bincount(lengths).cumsum()[:-1], start=1
        ):
            if n_words < _SMALL_BATCH_WORDS:
                for word_index, word_node in zip(
                    longest_first[:n_words], node[:n_words], strict=True
                ):
                    start, end = offsets[word_index : word_index + 2]
                    self._finish_alone(
                        symbols[start:end],
                        depth,
                        word_node,
                        last_label[start : end + 1],
                    )
                break
            ends = starts[:n_words] + depth
            node = self._next_node[node[:n_words], symbols[ends - 1]]
            label = self._longest_label[node]
            while len(ends):
                last_label[ends], state[ends] = label, self._target[label]
                length = self._length[label]
                blocked = self._blocked[
                    np.where(length < depth, state[ends - length], 0),
                    self._column[label],
                ]
                ends = ends[blocked]
                label = self._shorter_label[label[blocked]]

        is_end = np.zeros(len(symbols) + 1, bool)
        starts, ends = offsets[:-1], offsets[1:]
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_end[ends] = True
            ends = ends - self._length[last_label[ends]]
        return last_label[is_end], is_end.cumsum()[offsets]

    def _finish_alone(
        self, word: np.ndarray, depth: int, node: int, last_label: np.ndarray
    ) -> None:
        """Process one word from symbol ``depth`` onward in a scalar loop, avoiding NumPy call overhead."""

        @lru_cache(_TRANSITION_CACHE_SIZE)
        def advance(source: int, symbol: int) -> tuple[int, int]:
            next_node = self._next_node[source, symbol]
            return int(next_node), int(self._longest_label[next_node])

        @lru_cache(_TRANSITION_CACHE_SIZE)
        def is_blocked(previous_label: int, label: int) -> bool:
            return bool(
                self._blocked[self._target[previous_label], self._column[label]]
            )

        matched_labels = last_label[:depth].tolist()
        for symbol in word[depth - 1 :].tolist():
            node, label = advance(node, symbol)
            while (
                start := len(matched_labels) - self._length.item(label)
            ) and is_blocked(matched_labels[start], label):
                label = self._shorter_label.item(label)
            matched_labels.append(label)
        last_label[depth:] = matched_labels[depth:]

    def _apply_gadgets(
        self, n_symbols: int, merge_pairs: dict[int, tuple[int, int]]
    ) -> dict[int, tuple[int, ...]]:
        """Build the transition table and return the symbol sequence of every label that has arcs.

        Each label reserves one column for itself and one for each later label that will start with it.
        Reassigning some of u's columns to uv therefore gives uv an arc wherever u currently has one.
        """
        width = [1] * len(self.labels)
        for merged, (left, _) in reversed(merge_pairs.items()):
            width[left] += width[merged]
        column = [
            0,
            *np.cumsum(width[: n_symbols - 1]).tolist(),
            *[0] * len(merge_pairs),
        ]
        target = [0] * len(self.labels)
        spellings = {symbol: (symbol,) for symbol in range(n_symbols)}
        blocked = SharedPageTable(
            len(self.labels), 8, len(merge_pairs) + 1, len(merge_pairs), bool
        )

        for new_state, (merged, (left, right)) in enumerate(
            merge_pairs.items(), start=1
        ):
            if (
                left not in spellings
                or right not in spellings
                or blocked[target[left], column[right]]
            ):
                continue
            # If u = v, this range still includes uv: a run of u is merged from the left.
            blocked.copy_row(target[left], new_state)
            blocked.fill(new_state, column[right], column[right] + width[right], True)
            width[left] -= width[merged]
            column[merged] = column[left] + width[left]
            target[merged], target[left] = target[right], new_state
            spellings[merged] = spellings[left] + spellings[right]

        reachable = np.union1d(target, [0])
        self._blocked = blocked.freeze(reachable)
        self._target, self._column = np.searchsorted(reachable, target), np.array(
            column
        )
        return spellings

    def _index_spellings(
        self, spellings: dict[int, tuple[int, ...]], n_symbols: int
    ) -> None:
        """Build the Aho-Corasick tables that list, longest first, the labels ending at each symbol of a word."""
        children, label_by_node = [{}], {}
        self._length, self._shorter_label = np.zeros((2, len(self.labels)), np.int32)
        for label, spelling in spellings.items():
            node = 0
            for symbol in spelling:
                node = children[node].setdefault(symbol, len(children))
                if node == len(children):
                    children.append({})
            label_by_node[node], self._length[label] = label, len(spelling)

        next_node = SharedPageTable(
            n_symbols, 4, len(children), len(children), np.int32
        )
        self._longest_label = np.zeros(len(children), np.int32)
        queue = deque([(0, 0)])
        while queue:
            node, suffix_link = queue.popleft()
            self._longest_label[node] = label_by_node.get(
                node, self._longest_label[suffix_link]
            )
            if node in label_by_node:
                self._shorter_label[label_by_node[node]] = self._longest_label[
                    suffix_link
                ]
            next_node.copy_row(suffix_link, node)
            for symbol, child in children[node].items():
                queue.append((child, next_node[node, symbol]))
                next_node.fill(node, symbol, symbol + 1, child)
        self._next_node = next_node.freeze()
