"""A bidirectional gated recurrent network with attention pooling, in NumPy.

It reads windows of words. A word enters as the sum of its own vector and the mean of the
vectors of its character runs, so that it can judge words it has never seen by their
spelling. Both kinds of vectors are found by hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tejido.llm.words import Words, character_ngrams

#: Vectors per table, their length, and the units of each direction.
BUCKETS, WIDTH, UNITS = 1 << 14, 16, 12
RUNS = (3, 4)
#: Words of a window, and from one window to the next.
WINDOW, STRIDE = 32, 16
BATCH = 2048


@dataclass
class Spelling:
    """Distinct words as table rows: one for the word, several for its character runs."""

    word: np.ndarray
    run: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, words: Words, which: np.ndarray) -> Spelling:
        runs = [character_ngrams(words, which, n) for n in RUNS]
        owner = np.concatenate([o for o, _ in runs])
        run = (np.concatenate([c for _, c in runs]) % np.uint64(BUCKETS)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return cls((words.code[which] % np.uint64(BUCKETS)).astype(np.int64), run[order], owner[order])


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row of every window, and its words as 1 + their place in ``words``, 0 where the text
    has fewer. Windows overlap, and the last one ends with the text."""
    count = words.per_row()
    number = np.where(count > 0, np.maximum(np.ceil((count - WINDOW) / STRIDE), 0) + 1, 0).astype(np.int64)
    row = np.repeat(np.arange(words.rows), number)
    k = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.minimum(k * STRIDE, np.maximum(count[row] - WINDOW, 0))
    inside = begin[:, None] + np.arange(WINDOW)
    return row, np.where(inside < count[row][:, None], inside + (np.cumsum(count) - count)[row][:, None] + 1, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name; ``forward`` and ``backward`` units have weights of their own."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, seed: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        small = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
        w = {"word": np.zeros((BUCKETS, WIDTH), np.float32), "run": 3 * small(BUCKETS, WIDTH), "look": small(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for side in ("forward", "backward"):
            w |= {f"in_{side}": draw(WIDTH, 3 * UNITS), f"at_{side}": np.zeros(3 * UNITS, np.float32), f"on_{side}": draw(UNITS, 3 * UNITS)}
        return cls(w)

    def vectors(self, spelling: Spelling) -> np.ndarray:
        """One vector per word; row 0 is an absent word."""
        n = len(spelling.word)
        out = np.zeros((n + 1, WIDTH), np.float32)
        start = np.searchsorted(spelling.owner, np.arange(n + 1))
        for a in range(0, n, BATCH):
            first = start[a : a + BATCH + 1]
            total = np.zeros((first[-1] - first[0] + 1, WIDTH), np.float32)
            np.cumsum(self.weights["run"][spelling.run[first[0] : first[-1]]], axis=0, out=total[1:])
            out[a + 1 : a + len(first)] = np.diff(total[first - first[0]], axis=0) / np.maximum(np.diff(first), 1)[:, None]
        out[1:] += self.weights["word"][spelling.word]
        return out

    def _read(self, side: str, gates: np.ndarray, word: np.ndarray, states: np.ndarray, keep: list | None = None) -> None:
        """Write the state after each word to ``states`` (words, windows, UNITS). ``gates``
        has 3 * UNITS inputs for every word that ``word`` (windows, words) may name."""
        n, length = word.shape
        state, on = np.zeros((n, UNITS), np.float32), self.weights[f"on_{side}"]
        for t in range(length) if side == "forward" else range(length - 1, -1, -1):
            own, given = state @ on, gates[word[:, t]]
            both = _sigmoid(given[:, : 2 * UNITS] + own[:, : 2 * UNITS])
            stay, reset = both[:, :UNITS], both[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
            if keep is not None:
                keep.append((t, state, own[:, 2 * UNITS :], stay, reset, new))
            state = new + stay * (state - new)
            states[t] = state

    def _states(self, gates: dict[str, np.ndarray], word: np.ndarray, kept: dict[str, list] | None = None) -> np.ndarray:
        """Both directions' states: windows, words, 2 * UNITS."""
        states = np.zeros((2, word.shape[1], len(word), UNITS), np.float32)
        for i, side in enumerate(gates):
            self._read(side, gates[side], word, states[i], None if kept is None else kept[side])
        return states.transpose(2, 1, 0, 3).reshape(*word.shape, 2 * UNITS)

    def _gates(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {s: vectors @ self.weights[f"in_{s}"] + self.weights[f"at_{s}"] for s in ("forward", "backward")}

    def _pool(self, states: np.ndarray, absent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = states @ self.weights["look"]
        weight = np.exp(np.where(absent, -1e9, weight - weight.max(1, keepdims=True)))
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-30)
        return weight, (weight[:, None, :] @ states)[:, 0]

    def judge(self, spelling: Spelling, word: np.ndarray) -> np.ndarray:
        """A logit per window; ``word``: 1 + the place in ``spelling``, 0 for none."""
        gates, out = self._gates(self.vectors(spelling)), np.zeros(len(word), np.float32)
        for a in range(0, len(word), BATCH):
            part = word[a : a + BATCH]
            out[a : a + BATCH] = self._pool(self._states(gates, part), part == 0)[1] @ self.weights["out"] + self.weights["bias"]
        return out

    def slopes(self, spelling: Spelling, word: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over some windows."""
        w, kept = self.weights, {"forward": [], "backward": []}
        vectors = self.vectors(spelling)
        seen = vectors[word]
        states = self._states(self._gates(vectors), word, kept)
        weight, pooled = self._pool(states, word == 0)
        error = ((_sigmoid(pooled @ w["out"] + w["bias"]) - label) / len(label)).astype(np.float32)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        part = (states @ to_pooled[:, :, None])[:, :, 0]
        to_look = weight * (part - (weight * part).sum(1, keepdims=True))
        grad["look"] = np.einsum("nt,ntu->u", to_look, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_look[:, :, None] * w["look"]
        to_seen = np.zeros_like(seen)
        for i, (side, steps) in enumerate(kept.items()):
            on, to_gates = w[f"on_{side}"], np.zeros((*word.shape, 3 * UNITS), np.float32)
            grad_on, back = np.zeros_like(on), np.zeros((len(word), UNITS), np.float32)
            for t, before, own_new, stay, reset, new in reversed(steps):
                back = back + to_states[:, t, i * UNITS : (i + 1) * UNITS]
                d_new = back * (1 - stay) * (1 - new**2)
                d_stay = back * (before - new) * stay * (1 - stay)
                d_reset = d_new * own_new * reset * (1 - reset)
                to_gates[:, t] = np.concatenate([d_stay, d_reset, d_new], axis=1)
                to_own = np.concatenate([d_stay, d_reset, d_new * reset], axis=1)
                grad_on += before.T @ to_own
                back = back * stay + to_own @ on.T
            flat = to_gates.reshape(-1, 3 * UNITS)
            grad |= {f"on_{side}": grad_on, f"at_{side}": flat.sum(0), f"in_{side}": seen.reshape(-1, WIDTH).T @ flat}
            to_seen += to_gates @ w[f"in_{side}"].T
        to_word = np.zeros_like(vectors)
        np.add.at(to_word, word.ravel(), to_seen.reshape(-1, WIDTH))
        to_word = to_word[1:]
        grad["word"], grad["run"] = np.zeros_like(w["word"]), np.zeros_like(w["run"])
        np.add.at(grad["word"], spelling.word, to_word)
        times = np.maximum(np.bincount(spelling.owner, minlength=len(to_word)), 1)[:, None]
        np.add.at(grad["run"], spelling.run, (to_word / times).astype(np.float32)[spelling.owner])
        return grad


class Adam:
    """Adaptive gradient steps on a network's weights."""

    def __init__(self, network: Network, rate: float = 0.01):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.weights.items()}

    def step(self, grad: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
            self.network.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def batches(n: int, size: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Shuffled runs of at most ``size`` of ``n`` items, without end."""
    while True:
        order = rng.permutation(n)
        for a in range(0, n, size):
            yield order[a : a + size]
