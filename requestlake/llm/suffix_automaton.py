"""A generalised suffix automaton: a compact index of all substrings of a set of sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton over 32-bit integer symbols, with integer states and initial state 0.

    A state represents the substrings with the same end positions. The longest has `lengths[state]`
    symbols. The suffix link `links[state]` is the state of the longest suffix with more end
    positions. All data is stored in flat arrays, which are compact and cheap for a task to load.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        builder = _AutomatonBuilder(sequences)
        self.links = builder.links
        self.lengths = builder.lengths
        self._first_move = array("i", [0])
        self._symbols = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            symbols = sorted(transitions)
            self._symbols.extend(symbols)
            self._targets.extend(map(transitions.get, symbols))
            self._first_move.append(len(self._symbols))

    def move(self, state: int, symbol: int) -> int:
        """Return the state reached from `state` on `symbol`, or 0 if there is no transition."""
        end = self._first_move[state + 1]
        index = bisect_left(self._symbols, symbol, self._first_move[state], end)
        return (
            self._targets[index]
            if index < end and self._symbols[index] == symbol
            else 0
        )

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while not (target := self.move(state, symbol)) and state:
                state = self.links[state]
                length = self.lengths[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def window_states(self, symbols: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each `width`-symbol window. `symbols` must be an indexed sequence."""
        state = 0
        for count, symbol in enumerate(symbols, 1):
            state = self.move(state, symbol)
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                yield state


class _AutomatonBuilder:
    """Builds the automaton incrementally, with one transition dict per state in `moves`."""

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.lengths = array("i", [0])
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, source: int, symbol: int) -> int:
        """Return the state whose longest string is `source`'s plus `symbol`, cloning if needed."""
        target = self.moves[source][symbol]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.links[source]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
