"""A character tagger: bidirectional LSTM with CRF transitions, trained and applied in numpy."""

from __future__ import annotations

import numpy as np

CHARACTERS = 128  # ASCII by itself; all others share the last class, and padding has class 0
EMBEDDING = 12
HIDDEN = 16


def character_classes(windows: list[str], length: int) -> np.ndarray:
    """One row per window, filled up with class 0."""
    codes = np.zeros((len(windows), length), np.int64)
    for row, window in zip(codes, windows):
        found = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        row[:len(found)] = np.minimum(found, CHARACTERS - 1)
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Weights by name. Directions are 0, forward, and 1, backward."""

    def __init__(self, tags: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.tags = tags
        shapes = {"embedding": (CHARACTERS, EMBEDDING), "emit": (2 * HIDDEN, tags), "emit_bias": (tags,), "move": (tags, tags)}
        for way in range(2):
            shapes |= {f"in{way}": (EMBEDDING, 4 * HIDDEN), f"again{way}": (HIDDEN, 4 * HIDDEN), f"bias{way}": (4 * HIDDEN,)}
        self.weights = {k: (random.normal(0, 0.25, s) if len(s) == 2 and k != "move" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _lstm(self, inputs: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states by position, and what the backward pass needs."""
        w, (count, length, _) = self.weights, inputs.shape
        fed = inputs @ w[f"in{way}"] + w[f"bias{way}"]
        hidden = cell = np.zeros((count, HIDDEN), np.float32)
        states, kept = np.empty((count, length, HIDDEN), np.float32), []
        for at in range(length) if way == 0 else range(length - 1, -1, -1):
            gates = fed[:, at] + hidden @ w[f"again{way}"]
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            take, forget, show = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:]
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, last = cell, hidden
            cell = forget * cell + take * new
            bent = np.tanh(cell)
            hidden = show * bent
            states[:, at] = hidden
            kept.append((at, take, forget, show, new, before, last, bent))
        return states, kept

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        inputs = self.weights["embedding"][codes]
        (ahead, one), (back, two) = self._lstm(inputs, 0), self._lstm(inputs, 1)
        states = np.concatenate([ahead, back], axis=2)
        return states @ self.weights["emit"] + self.weights["emit_bias"], inputs, states, [one, two]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag path of each row (Viterbi)."""
        scores, move = self._scores(codes)[0], self.weights["move"]
        best, came = scores[:, 0], []
        for at in range(1, codes.shape[1]):
            paths = best[:, :, None] + move
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, at]
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][:, None], axis=1)[:, 0])
        return np.stack(path[::-1], axis=1)

    def _gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the target paths."""
        w, (count, length) = self.weights, codes.shape
        scores, inputs, states, kept = self._scores(codes)
        grown, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(w["move"])
        ahead, back = np.empty_like(grown), np.ones_like(grown)
        for at in range(length):  # scaled sums over all paths up to and from each position
            ahead[:, at] = grown[:, at] * (ahead[:, at - 1] @ move if at else 1)
            ahead[:, at] /= ahead[:, at].sum(axis=1, keepdims=True)
        for at in range(length - 2, -1, -1):
            back[:, at] = (back[:, at + 1] * grown[:, at + 1]) @ move.T
            back[:, at] /= back[:, at].sum(axis=1, keepdims=True)
        share = ahead * back
        error = share / share.sum(axis=2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * move * (back * grown)[:, 1:, None, :]
        pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        np.subtract.at(pairs, (target[:, :-1], target[:, 1:]), 1)
        np.put_along_axis(error, target[:, :, None], np.take_along_axis(error, target[:, :, None], axis=2) - 1, axis=2)
        error /= count
        found = {"move": pairs / count, "emit": np.einsum("nth,ntk->hk", states, error), "emit_bias": error.sum(axis=(0, 1))}
        to_states, to_inputs = error @ w["emit"].T, np.zeros_like(inputs)
        for way in range(2):
            mine = to_states[:, :, way * HIDDEN:(way + 1) * HIDDEN]
            to_hidden = to_cell = np.zeros((count, HIDDEN), np.float32)
            to_gates, again = np.zeros((count, length, 4 * HIDDEN), np.float32), np.zeros_like(w[f"again{way}"])
            for at, take, forget, show, new, before, last, bent in reversed(kept[way]):
                to_hidden = to_hidden + mine[:, at]
                to_cell = to_cell + to_hidden * show * (1 - bent ** 2)
                gates = np.concatenate([to_cell * new * take * (1 - take), to_cell * before * forget * (1 - forget),
                                        to_hidden * bent * show * (1 - show), to_cell * take * (1 - new ** 2)], axis=1)
                to_gates[:, at] = gates
                again += last.T @ gates
                to_hidden, to_cell = gates @ w[f"again{way}"].T, to_cell * forget
            found |= {f"again{way}": again, f"in{way}": np.einsum("nte,ntg->eg", inputs, to_gates), f"bias{way}": to_gates.sum(axis=(0, 1))}
            to_inputs += to_gates @ w[f"in{way}"].T
        found["embedding"] = np.zeros_like(w["embedding"])
        np.add.at(found["embedding"], codes, to_inputs)
        return found

    def train(self, codes: np.ndarray, target: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on random batches; the rate falls to zero over the steps."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(codes), batch)
            for name, gradient in self._gradients(codes[rows], target[rows]).items():
                gradient = np.clip(gradient, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
