"""A gated recurrent network over symbols, with an output softmax in two steps, in numpy.

The network first gives the probability of the next symbol's class, then that of the symbol
among those of its class. Symbols below ``words`` are dealt to classes of ``class_size`` in
their order; each further symbol is a class of its own.

Documents run side by side in lanes, one after another, and a lane is cut into windows. The
state is carried from window to window, so every symbol is predicted from all of its document
before it; it starts anew after each document. Training truncates backpropagation at the start
of a window, and cuts long documents into pieces that are learned side by side.

Tables with a column per symbol of the text have the possible outcomes in rows, so that numpy
adds them up along contiguous memory.
"""

from __future__ import annotations

import heapq
from itertools import cycle, pairwise

import numpy as np

_NAMES = ("inputs", "state", "classes", "class_bias", "members", "member_bias")


class GatedModel:
    """Parameters and their use; ``end`` is the symbol that closes a document."""

    def __init__(self, words: int, others: int, class_size: int = 32, hidden: int = 32, end: int = 0, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words, self.class_size, self.hidden, self.end = words, class_size, hidden, end
        self.word_classes = -(-words // class_size)
        symbols, classes = words + others, self.word_classes + others

        def drawn(*shape):
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.inputs, self.state = drawn(symbols, 3 * hidden), drawn(hidden, 3 * hidden)
        self.classes, self.class_bias = drawn(hidden, classes), np.zeros(classes, np.float32)
        self.members, self.member_bias = drawn(words, hidden), np.zeros(words, np.float32)

    def start_from_counts(self, counts: np.ndarray) -> None:
        """Set the biases so that, before any training, symbols are as likely as they are frequent."""
        counts = counts + 1.0
        self.member_bias = np.log(counts[:self.words]).astype(np.float32)
        classes = np.bincount(self.class_of(np.arange(len(counts))), counts)
        self.class_bias = np.log(classes / classes.sum()).astype(np.float32)

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.words, symbols // self.class_size, symbols - self.words + self.word_classes)

    def vector(self) -> np.ndarray:
        """All parameters as one row of numbers."""
        return np.concatenate([getattr(self, name).ravel() for name in _NAMES])

    def with_vector(self, vector: np.ndarray) -> GatedModel:
        """Take over all parameters; later changes of a float32 ``vector`` change the model."""
        at, vector = 0, vector.astype(np.float32, copy=False)
        for name in _NAMES:
            old = getattr(self, name)
            setattr(self, name, vector[at:at + old.size].reshape(old.shape))
            at += old.size
        return self

    def log_probabilities(self, symbols: np.ndarray, starts: np.ndarray, lanes: int = 128, window: int = 64) -> np.ndarray:
        """The natural log-probability of each symbol given its document so far.

        ``starts`` are the places in ``symbols`` where documents begin.
        """
        result = np.zeros(len(symbols), dtype=np.float32)
        places = in_lanes(starts, len(symbols), lanes)
        lengths = (places >= 0).sum(axis=1)
        state = np.zeros((len(places), self.hidden), np.float32)
        for at in range(0, places.shape[1], window):
            running = int((lengths > at).sum())  # lanes are in order of length
            part = places[:running, at:at + window].T
            held = part >= 0
            seen = np.where(held, symbols[part], self.end)
            states, state = self._run(seen, state[:running])
            flat, target = states.reshape(-1, self.hidden)[held.ravel()], seen[held]
            result[part[held]] = self._outputs(flat, target)
        return result

    def _run(self, symbols: np.ndarray, state: np.ndarray, last: np.ndarray | None = None,
             keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The state before each symbol of a window, and the one after it.

        The state starts anew after the symbols that ``last`` marks, by default those that close
        a document. ``keep`` takes each step's update, reset, proposal and fresh state; a gate
        or state of all lanes lies in one piece, which numpy works through fastest.
        """
        hidden, (steps, lanes) = self.hidden, symbols.shape
        states = np.empty((steps + 1, lanes, hidden), np.float32)
        states[0] = state
        kept = np.empty((1, 4, lanes, hidden), np.float32) if keep is None else keep
        # A sigmoid is half of a tanh at half the place, and a half.
        inputs, recurrent = (np.stack([part * half for part, half in zip(np.split(table, 3, axis=1), np.float32([0.5, 0.5, 1]))])
                             for table in (self.inputs, self.state))
        given = np.take(inputs, symbols, axis=1)
        ends = symbols == self.end if last is None else last
        ending = ends.any(axis=1)
        parts = cycle([(step[:3], step[:2], *step) for step in kept])
        for t, (before, after, (products, gates, update, reset, proposal, fresh)) in enumerate(zip(states, states[1:], parts)):
            np.matmul(before, recurrent, out=products)
            gates += given[:2, t]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(reset, proposal, out=fresh)
            fresh += given[2, t]
            np.tanh(fresh, out=fresh)
            np.subtract(before, fresh, out=after)
            after *= update
            after += fresh
            if ending[t]:
                after[ends[t]] = 0
        return states[:-1], states[-1]

    def _outputs(self, states: np.ndarray, target: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Log-probability of each target symbol; ``gradient``, if given, takes the slopes of the loss."""
        kind, learns = self.class_of(target), gradient is not None
        scores = self.classes.T @ states.T
        scores += self.class_bias[:, None]
        result = _log_softmax(scores, kind, learns)
        if learns:
            gradient["classes"], gradient["class_bias"] = (scores @ states).T, scores.sum(axis=1)
            gradient["states"] = scores.T @ self.classes.T
            gradient["members"], gradient["member_bias"] = np.zeros_like(self.members), np.zeros_like(self.member_bias)
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(self.word_classes + 1))
        order = order[:bounds[-1]]
        some, within, chosen = states[order], target[order] % self.class_size, np.empty(len(order), np.float32)
        slopes = np.empty_like(some)
        for k, (begin, end) in enumerate(pairwise(bounds)):
            if begin == end:
                continue
            members, those = slice(k * self.class_size, min((k + 1) * self.class_size, self.words)), slice(begin, end)
            scores = self.members[members] @ some[those].T
            scores += self.member_bias[members, None]
            chosen[those] = _log_softmax(scores, within[those], learns)
            if learns:
                gradient["members"][members], gradient["member_bias"][members] = scores @ some[those], scores.sum(axis=1)
                slopes[those] = scores.T @ self.members[members]
        result[order] += chosen
        if learns:
            gradient["states"][order] += slopes
        return result

    def train(self, symbols: np.ndarray, starts: np.ndarray, window: int = 32, rate: float = 0.004, piece: int = 1024) -> None:
        """One pass over all symbols with truncated backpropagation and Adam steps.

        Documents longer than ``piece`` symbols are cut, and each piece starts without a state.
        The more symbols there are, the more lanes learn at once.
        """
        starts = np.union1d(starts, np.concatenate([np.arange(a, b, piece) for a, b in pairwise([*starts, len(symbols)])]))
        last = np.zeros(len(symbols), bool)
        last[starts[1:] - 1] = last[-1] = True
        places = in_lanes(starts, len(symbols), min(max(len(symbols) >> 12, 32), 128))
        lengths = (places >= 0).sum(axis=1)
        state = np.zeros((len(places), self.hidden), np.float32)
        numbers = self.vector()
        self.with_vector(numbers)
        first, second, slope, change = (np.zeros_like(numbers) for _ in range(4))
        for step, at in enumerate(range(0, places.shape[1], window), 1):
            running = int((lengths > at).sum())
            part = places[:running, at:at + window].T
            held = part >= 0
            seen = np.where(held, symbols[part], self.end)
            gradient, state = self._gradient(seen, held, state[:running], last[part])
            np.concatenate([gradient[name].ravel() for name in _NAMES], out=slope)
            slope /= float(held.sum())
            np.subtract(slope, first, out=change)
            change *= 0.1
            first += change
            slope *= slope
            slope -= second
            slope *= 0.01
            second += slope
            np.divide(second, 1 - 0.99 ** step, out=slope)
            np.sqrt(slope, out=slope)
            slope += 1e-6
            np.multiply(first, rate / (1 - 0.9 ** step), out=change)
            change /= slope
            numbers -= change

    def _gradient(self, symbols: np.ndarray, held: np.ndarray, state: np.ndarray, last: np.ndarray | None = None) -> tuple[dict, np.ndarray]:
        """The slope of the loss over one window, and the state after it."""
        hidden, gradient = self.hidden, {}
        last = symbols == self.end if last is None else last
        steps = np.empty((len(symbols), 4, symbols.shape[1], hidden), np.float32)
        states, after = self._run(symbols, state, last, steps)
        kept = slice(None) if held.all() else held.ravel()
        self._outputs(states.reshape(-1, hidden)[kept], symbols.ravel()[kept], gradient)
        on_states = gradient.pop("states")
        if len(on_states) < held.size:
            on_states, some = np.zeros((held.size, hidden), np.float32), on_states
            on_states[kept] = some
        on_states = on_states.reshape(states.shape)
        update, reset, proposal, fresh = steps.swapaxes(0, 1)
        # How the state after a step changes with what goes into the fresh state and into the update.
        carried, rest = update.copy(), 1 - update
        by_update = states - fresh
        carried[last] = by_update[last] = 0
        by_update *= carried
        by_update *= rest
        by_fresh = 1 - fresh * fresh
        by_fresh *= rest
        by_fresh[last] = 0
        by_reset = proposal * reset
        by_reset *= 1 - reset
        given, on_fresh, later = np.empty((*symbols.shape, 3 * hidden), np.float32), np.empty_like(states), np.zeros_like(state)
        back = np.ascontiguousarray(self.state.T)
        for t in range(len(symbols) - 1, -1, -1):
            np.multiply(later, by_fresh[t], out=on_fresh[t])
            np.multiply(later, by_update[t], out=given[t, :, :hidden])
            np.multiply(on_fresh[t], by_reset[t], out=given[t, :, hidden:2 * hidden])
            np.multiply(on_fresh[t], reset[t], out=given[t, :, 2 * hidden:])
            later *= carried[t]
            later += given[t] @ back
            later += on_states[t]
        gradient["state"] = states.reshape(-1, hidden).T @ given.reshape(-1, 3 * hidden)
        given[..., 2 * hidden:] = on_fresh
        gradient["inputs"] = _sums_by(symbols.ravel(), given.reshape(-1, 3 * hidden), len(self.inputs))
        return gradient, after


def _sums_by(symbols: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each symbol."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    found, first = np.unique(symbols[order], return_index=True)
    sums = np.zeros((size, rows.shape[1]), np.float32)
    # As complex numbers, two columns are added up at a time.
    wide = np.complex64 if rows.shape[1] % 2 == 0 else np.float32
    sums[found] = np.add.reduceat(rows.take(order, axis=0).view(wide), first, axis=0).view(np.float32)
    return sums


def _log_softmax(scores: np.ndarray, chosen: np.ndarray, slopes: bool) -> np.ndarray:
    """The log-probability of the chosen row in each column; with ``slopes``, ``scores`` become those of the loss."""
    columns = np.arange(len(chosen))
    scores -= scores.max(axis=0)
    result = scores[chosen, columns]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    if slopes:
        scores /= total
        scores[chosen, columns] -= 1
    return result - np.log(total)


def in_lanes(starts: np.ndarray, size: int, lanes: int) -> np.ndarray:
    """Deal documents to lanes of about equal length; returns the places of each lane's symbols.

    Lanes are in order of falling length and filled up with -1.
    """
    sizes = np.diff(starts, append=size)
    heap = [(0, lane) for lane in range(min(lanes, len(starts)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for k in np.argsort(-sizes, kind="stable"):
        length, lane = heapq.heappop(heap)
        dealt[lane].append(k)
        heapq.heappush(heap, (length + int(sizes[k]), lane))
    order = sorted(heap, key=lambda entry: (-entry[0], entry[1]))
    places = np.full((len(heap), order[0][0] if order else 0), -1, dtype=np.int64)
    for row, (length, lane) in enumerate(order):
        at = 0
        for k in dealt[lane]:
            places[row, at:at + sizes[k]] = np.arange(starts[k], starts[k] + sizes[k])
            at += sizes[k]
    return places
