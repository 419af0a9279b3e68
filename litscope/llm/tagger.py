"""Character tagger: a bidirectional LSTM whose label sequence is scored by a CRF, in numpy.

Training minimises the CRF's negative log likelihood with Adam; decoding is
Viterbi search.  All functions take batches of equally long rows of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = np.float32(-1e4)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def run_lstm(inputs: np.ndarray, recurrent: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states of (time, batch, 4 * units) inputs, and what the backward pass needs."""
    steps, batch, width = inputs.shape
    units = width // 4
    hidden, cell = np.zeros((steps + 1, batch, units), np.float32), np.zeros((batch, units), np.float32)
    saved = []
    for t in range(steps):
        z = inputs[t] + hidden[t] @ recurrent
        gates, new = sigmoid(z[:, :3 * units]), np.tanh(z[:, 3 * units:])
        before, cell = cell, gates[:, units:2 * units] * cell + gates[:, :units] * new
        squashed = np.tanh(cell)
        hidden[t + 1] = gates[:, 2 * units:] * squashed
        if keep:
            saved.append((gates, new, before, squashed))
    return hidden, saved


def lstm_gradients(slope: np.ndarray, hidden: np.ndarray, saved: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    steps, batch, units = slope.shape
    inputs, weights = np.zeros((steps, batch, 4 * units), np.float32), np.zeros_like(recurrent)
    later_hidden, later_cell = np.zeros((batch, units), np.float32), np.zeros((batch, units), np.float32)
    for t in range(steps - 1, -1, -1):
        gates, new, before, squashed = saved[t]
        enter, forget, leave = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        dh = slope[t] + later_hidden
        dc = dh * leave * (1 - squashed**2) + later_cell
        inputs[t] = np.concatenate([dc * new * enter * (1 - enter), dc * before * forget * (1 - forget),
                                    dh * squashed * leave * (1 - leave), dc * enter * (1 - new**2)], axis=1)
        weights += hidden[t].T @ inputs[t]
        later_hidden, later_cell = inputs[t] @ recurrent.T, dc * forget
    return inputs, weights


@dataclass
class Tagger:
    """``weights``: symbol and recurrent weights of both directions, output weights and bias, label transitions."""

    weights: dict[str, np.ndarray]
    allowed: np.ndarray

    @classmethod
    def new(cls, symbols: int, labels: int, allowed: np.ndarray, units: int = 24, seed: int = 7) -> Tagger:
        """``allowed[a, b]``: label ``b`` may follow ``a``."""
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(units), shape).astype(np.float32)
        weights = {"in0": draw(symbols, 4 * units), "in1": draw(symbols, 4 * units), "rec0": draw(units, 4 * units),
                   "rec1": draw(units, 4 * units), "out": draw(2 * units, labels), "bias": np.zeros(labels, np.float32),
                   "next": np.zeros((labels, labels), np.float32)}
        return cls(weights, allowed)

    def transitions(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["next"], NEVER)

    def emissions(self, rows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Label scores, (time, batch, labels)."""
        w, symbols = self.weights, rows.T
        ahead, saved0 = run_lstm(w["in0"][symbols], w["rec0"], keep)
        behind, saved1 = run_lstm(w["in1"][symbols[::-1]], w["rec1"], keep)
        states = np.concatenate([ahead[1:], behind[1:][::-1]], axis=2)
        return states @ w["out"] + w["bias"], (states, ahead, saved0, behind, saved1)

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """Best labels of each row."""
        scores, _ = self.emissions(rows)
        moves, value, came = self.transitions(), scores[0], []
        for emission in scores[1:]:
            paths = value[:, :, None] + moves
            came.append(paths.argmax(1))
            value = paths.max(1) + emission
        labels = np.empty(rows.shape, np.int64)
        labels[:, -1] = value.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            labels[:, t] = came[t][np.arange(len(rows)), labels[:, t + 1]]
        return labels

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the labels, and its gradients."""
        w, symbols, gold, moves = self.weights, rows.T, labels.T, self.transitions()
        scores, (states, ahead, saved0, behind, saved1) = self.emissions(rows, keep=True)
        steps, batch, count = scores.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = log_sum(forward[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            backward[t] = log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = log_sum(forward[-1], 1)
        slope = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        chosen = np.take_along_axis(scores, gold[:, :, None], 2).sum((0, 2)) + moves[gold[:-1], gold[1:]].sum(0)
        np.put_along_axis(slope, gold[:, :, None], np.take_along_axis(slope, gold[:, :, None], 2) - 1, 2)
        np.add.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), -1)
        slope /= batch
        units = len(w["rec0"])
        down = slope @ w["out"].T
        grads = {"out": np.tensordot(states, slope, ((0, 1), (0, 1))), "bias": slope.sum((0, 1)), "next": np.where(self.allowed, pairs / batch, 0)}
        first, grads["rec0"] = lstm_gradients(down[:, :, :units], ahead, saved0, w["rec0"])
        second, grads["rec1"] = lstm_gradients(down[::-1, :, units:], behind, saved1, w["rec1"])
        for name, part, order in (("in0", first, symbols), ("in1", second, symbols[::-1])):
            seen = (order.ravel() == np.arange(len(w[name]))[:, None]).astype(np.float32)
            grads[name] = seen @ part.reshape(steps * batch, -1)
        return float((total - chosen).mean()), grads

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 350, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = random.integers(0, len(rows), batch)
            _, grads = self.gradients(rows[pick], labels[pick])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, slope in grads.items():
                slope = slope * min(1.0, 5 / max(norm, 1e-9))
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                unbiased = mean[name] / (1 - 0.9**step), square[name] / (1 - 0.99**step)
                self.weights[name] -= (pace * unbiased[0] / (np.sqrt(unbiased[1]) + 1e-6)).astype(np.float32)
