"""Suffix automaton construction and vectorised greedy parsing against multiple automata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tunemart.llm.batches import expand_ranges

_LANE_BYTES = 1024
_WARMUP_BYTES = 128


def build_suffix_automaton(exemplar: bytes) -> np.ndarray:
    """Build a suffix automaton and return its edges as (state, byte, next state) rows.

    The paths from state 0 correspond exactly to the substrings of `exemplar`.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in exemplar:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, out_edges in enumerate(edges)
        for edge in out_edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class CrossParser:
    """Greedily splits texts into the longest phrases found in each of several exemplars.

    Each automaton is compiled to a dense transition table over its alphabet, with column 0 for all
    other bytes. On a missing transition, the phrase ends and the byte is reprocessed from the start
    state; a byte absent from the exemplar forms its own phrase. Each table entry is twice the offset
    of the next state's row, plus 1 if the transition starts a new phrase.
    """

    def __init__(self, automata: Sequence[np.ndarray]):
        self._columns = np.zeros((256, len(automata)), np.int32)
        tables, dead_ends, offset = [], [], 0
        for index, edges in enumerate(automata):
            states, symbols, targets = edges.T
            alphabet = np.unique(symbols)
            self._columns[alphabet, index] = np.arange(1, len(alphabet) + 1)
            width = len(alphabet) + 1
            n_states = int(targets.max(initial=0)) + 1
            columns = self._columns[symbols, index]
            entries = 2 * (offset + targets * width)
            dead_ends.append(2 * (offset + n_states * width))
            restart_row = np.full(width, dead_ends[-1], np.int32)
            restart_row[columns[states == 0]] = entries[states == 0]
            table = np.tile(restart_row + 1, (n_states + 1, 1))
            table[states, columns] = entries
            tables.append(table.ravel())
            offset += table.size
        self._table = np.concatenate(tables)
        self._dead_ends = np.array(dead_ends, np.int32)

    def count_phrases(self, content: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return phrase counts with one row per text (delimited by `ends`) and one column per exemplar.

        Texts are split into lanes that are parsed in lockstep. Greedy parses converge within a few
        phrases wherever they start, so a short warm-up almost always predicts the final state of
        the previous lane. If the prediction is wrong, the lane is reparsed from the correct state.
        """
        sizes = np.diff(ends, prepend=0)
        text_indices, lane_indices = expand_ranges(
            np.zeros_like(sizes), -(-sizes // _LANE_BYTES)
        )
        starts = (ends - sizes)[text_indices] + lane_indices * _LANE_BYTES
        stops = np.minimum(starts + _LANE_BYTES, ends[text_indices])
        initial = np.tile(self._dead_ends, (len(starts), 1))
        is_continuation = lane_indices > 0
        predicted, _ = self._advance(
            content, starts - is_continuation * _WARMUP_BYTES, starts, initial
        )
        final, phrase_counts = self._advance(content, starts, stops, predicted)

        is_mispredicted = is_continuation[:, None] & (
            predicted != np.roll(final, 1, axis=0)
        )
        for first_lane, exemplar in np.argwhere(is_mispredicted):
            for lane in range(first_lane, len(starts)):
                entry = final[lane - 1, exemplar]
                cell = (lane, exemplar)
                if not is_continuation[lane] or predicted[cell] == entry:
                    break
                columns = self._columns[content[starts[lane] : stops[lane]], exemplar]
                predicted[cell], final[cell], phrase_counts[cell] = (
                    entry,
                    *self._advance_one(columns, entry),
                )
        totals = np.zeros((len(ends), len(self._dead_ends)), np.int64)
        np.add.at(totals, text_indices, phrase_counts)
        return totals

    def _advance(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final table entry and the number of phrases started, per lane and exemplar."""
        lengths = stops - starts
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        starts, entries, phrase_counts = (
            starts[longest_first],
            entries[longest_first],
            0 * entries,
        )
        for step, n_active in enumerate(active_counts):
            columns = self._columns.take(content.take(starts[:n_active] + step), axis=0)
            entries[:n_active] = self._table.take((entries[:n_active] >> 1) + columns)
            phrase_counts[:n_active] += entries[:n_active] & 1
        inverse_order = np.argsort(longest_first)
        return entries[inverse_order], phrase_counts[inverse_order]

    def _advance_one(self, columns: np.ndarray, entry: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for column in columns.tolist():
            entry = table[(entry >> 1) + column]
            phrase_count += entry & 1
        return entry, phrase_count
