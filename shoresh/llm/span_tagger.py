"""A character tagger in numpy: a bidirectional LSTM whose scores a CRF joins to the best tag sequence.

Windows all have the same length, so a batch is one array and the recurrences run over whole
columns of it. Character 0 pads.
"""

from __future__ import annotations

import numpy as np

#: Characters by number: printable ASCII keeps its own, anything else is a letter, a blank or a sign.
N_CHARACTERS = 99


def character_codes(text: str) -> np.ndarray:
    """One small number for each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points >= 32) & (points < 127), points - 31, 98).astype(np.int64)
    codes[points < 32] = 97
    codes[points > 0xBF] = 96
    return codes


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Tags each character of equally long windows. Deterministic for a given seed and data."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        h = hidden
        self.hidden, self.tags = h, tags
        self.weights = {"emit": draw.normal(0, 0.1, (2 * h, tags)), "bias": np.zeros(tags),
                        "step": np.zeros((tags, tags)), "start": np.zeros(tags)}
        for side in ("forward", "backward"):
            table = draw.normal(0, 0.3, (N_CHARACTERS, 4 * h))
            table[:, h:2 * h] += 1  # remember by default
            self.weights[side] = table
            self.weights[side + "_loop"] = draw.normal(0, 0.5 / np.sqrt(h), (h, 4 * h))

    def _run(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States of one direction, (windows, positions, hidden), and what its gradient needs."""
        h, n = self.hidden, len(codes)
        table, loop = self.weights[side], self.weights[side + "_loop"]
        state, cell = np.zeros((n, h)), np.zeros((n, h))
        states, kept = np.empty((*codes.shape, h)), []
        positions = range(codes.shape[1]) if side == "forward" else range(codes.shape[1] - 1, -1, -1)
        for t in positions:
            z = table[codes[:, t]] + state @ loop
            let, keep, out = sigmoid(z[:, :h]), sigmoid(z[:, h:2 * h]), sigmoid(z[:, 2 * h:3 * h])
            new = np.tanh(z[:, 3 * h:])
            before, cell_before = state, cell
            cell = keep * cell + let * new
            squashed = np.tanh(cell)
            state = out * squashed
            states[:, t] = state
            kept.append((t, let, keep, out, new, squashed, before, cell_before))
        return states, kept

    def _back(self, codes: np.ndarray, side: str, kept: list, slope: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction, given those of its states."""
        loop = self.weights[side + "_loop"]
        to_state = to_cell = np.zeros((len(codes), self.hidden))
        for t, let, keep, out, new, squashed, before, cell_before in reversed(kept):
            to_state = to_state + slope[:, t]
            to_cell = to_cell + to_state * out * (1 - squashed**2)
            z = np.hstack([to_cell * new * let * (1 - let), to_cell * cell_before * keep * (1 - keep),
                           to_state * squashed * out * (1 - out), to_cell * let * (1 - new**2)])
            np.add.at(grads[side], codes[:, t], z)
            grads[side + "_loop"] += before.T @ z
            to_state, to_cell = z @ loop.T, to_cell * keep

    def _loss(self, codes: np.ndarray, gold: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of the gold tags of a batch, and its gradients."""
        n, length = codes.shape
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        (ahead, kept_a), (behind, kept_b) = self._run(codes, "forward"), self._run(codes, "backward")
        states = np.concatenate([ahead, behind], axis=2)
        scores = states @ w["emit"] + w["bias"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[:, 0] = w["start"] + scores[:, 0]
        for t in range(1, length):
            alpha[:, t] = log_sum(alpha[:, t - 1][:, :, None] + w["step"], 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            beta[:, t] = log_sum(w["step"] + (scores[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = log_sum(alpha[:, -1], 1)
        chance = np.exp(alpha + beta - total[:, None, None])
        rows, columns = np.arange(n)[:, None], np.arange(length)
        loss = total.sum() - scores[rows, columns, gold].sum() - w["start"][gold[:, 0]].sum() - w["step"][gold[:, :-1], gold[:, 1:]].sum()
        chance[rows, columns, gold] -= 1
        for t in range(1, length):
            grads["step"] += np.exp(alpha[:, t - 1][:, :, None] + w["step"] + (scores[:, t] + beta[:, t])[:, None, :]
                                    - total[:, None, None]).sum(axis=0)
        np.subtract.at(grads["step"], (gold[:, :-1], gold[:, 1:]), 1)
        grads["start"] = chance[:, 0].sum(axis=0)
        grads["bias"] = chance.sum(axis=(0, 1))
        grads["emit"] = np.tensordot(states, chance, ([0, 1], [0, 1]))
        slope = chance @ w["emit"].T
        self._back(codes, "forward", kept_a, slope[:, :, :self.hidden], grads)
        self._back(codes, "backward", kept_b, slope[:, :, self.hidden:], grads)
        return loss / n, {k: v / n for k, v in grads.items()}

    def fit(self, codes: np.ndarray, gold: np.ndarray, passes: int = 12, batch: int = 32, rate: float = 0.02) -> "SpanTagger":
        """Learn from windows of character codes and their tags, by Adam with a falling rate."""
        draw = np.random.default_rng(11)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        steps, done = passes * -(-len(codes) // batch), 0
        for _ in range(passes):
            order = draw.permutation(len(codes))
            for at in range(0, len(order), batch):
                mine = order[at:at + batch]
                _, grads = self._loss(codes[mine], gold[mine])
                done += 1
                norm = np.sqrt(sum((g**2).sum() for g in grads.values()))
                for k, g in grads.items():
                    g = g * min(1, 5 / max(norm, 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    self.weights[k] -= rate * (1 - 0.9 * done / steps) * (first[k] / (1 - 0.9**done)) / (
                        np.sqrt(second[k] / (1 - 0.99**done)) + 1e-8)
        return self

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        w = self.weights
        states = np.concatenate([self._run(codes, side)[0] for side in ("forward", "backward")], axis=2)
        scores = states @ w["emit"] + w["bias"]
        best, came = w["start"] + scores[:, 0], []
        for t in range(1, codes.shape[1]):
            ways = best[:, :, None] + w["step"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
