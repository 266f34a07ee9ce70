"""A character tagger: two LSTMs, one for each direction, under a chain of tags, trained and run with numpy."""

from __future__ import annotations

import numpy as np

#: Characters of their own; others count as a letter or as something else.
ALPHABET = {chr(c): i for i, c in enumerate(range(32, 127))}
LETTER, OTHER, PAD = len(ALPHABET), len(ALPHABET) + 1, len(ALPHABET) + 2

VECTOR, HIDDEN = 12, 24
BATCH, EPOCHS, RATE = 64, 10, 0.01


def encode(text: str, width: int) -> np.ndarray:
    """Numbers of the characters, filled up to ``width``."""
    numbers = [ALPHABET.get(c, LETTER if c.isalpha() else OTHER) for c in text]
    return np.array(numbers + [PAD] * (width - len(numbers)), np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags each character of equally long windows; ``allowed[a, b]`` says whether tag b may follow tag a."""

    def __init__(self, allowed: np.ndarray, seed: int = 0) -> None:
        rng, tags = np.random.default_rng(seed), len(allowed)
        shapes = {"chars": (PAD + 1, VECTOR), "out": (2 * HIDDEN, tags), "out_bias": (tags,), "follow": (tags, tags)}
        for side in ("left", "right"):
            shapes |= {f"{side}_in": (VECTOR, 4 * HIDDEN), f"{side}_own": (HIDDEN, 4 * HIDDEN), f"{side}_bias": (4 * HIDDEN,)}
        self.parts = {name: (rng.normal(0, 1 / np.sqrt(shape[0]), shape) if len(shape) > 1 else np.zeros(shape)).astype(np.float32) for name, shape in shapes.items()}
        self.barred = np.where(allowed, 0, -1e4).astype(np.float32)

    def _read(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each character; x has the characters first, then the windows."""
        own = self.parts[f"{side}_own"]
        given = x @ self.parts[f"{side}_in"] + self.parts[f"{side}_bias"]
        state = memory = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = [], []
        for gates in given:
            gates = gates + state @ own
            let_in, keep, let_out = (_sigmoid(gates[:, i * HIDDEN : (i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            steps.append((state, memory, let_in, keep, let_out, new))
            memory = keep * memory + let_in * new
            state = let_out * np.tanh(memory)
            states.append(state)
        return np.stack(states), steps

    def _unread(self, side: str, x: np.ndarray, steps: list, slope: np.ndarray, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Carry the loss's slope back through ``_read``; returns the slope of x."""
        own = self.parts[f"{side}_own"]
        state_slope = memory_slope = np.zeros_like(slope[0])
        given, own_slope = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(own)
        for i in reversed(range(len(steps))):
            state, memory, let_in, keep, let_out, new = steps[i]
            bent = np.tanh(keep * memory + let_in * new)
            state_slope = state_slope + slope[i]
            memory_slope = memory_slope + state_slope * let_out * (1 - bent**2)
            given[i] = np.concatenate(
                (memory_slope * new * let_in * (1 - let_in), memory_slope * memory * keep * (1 - keep), state_slope * bent * let_out * (1 - let_out), memory_slope * let_in * (1 - new**2)), axis=1
            )
            own_slope += state.T @ given[i]
            state_slope, memory_slope = given[i] @ own.T, memory_slope * keep
        slopes |= {f"{side}_own": own_slope, f"{side}_bias": given.sum(axis=(0, 1)), f"{side}_in": np.einsum("tbv,tbh->vh", x, given)}
        return given @ self.parts[f"{side}_in"].T

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.parts["chars"][windows.T]
        left, left_steps = self._read("left", x)
        right, right_steps = self._read("right", x[::-1])
        both = np.concatenate((left, right[::-1]), axis=2)
        return both @ self.parts["out"] + self.parts["out_bias"], (x, both, left_steps, right_steps)

    def _slopes(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss (negative log-likelihood of the tags) and its slope for every part."""
        scores, (x, both, left_steps, right_steps) = self._scores(windows)
        follow, tags, count = self.parts["follow"] + self.barred, tags.T, len(windows)
        ahead = [scores[0]]
        for s in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + follow, 1) + s)
        total = _log_sum(ahead[-1], 1)
        behind, follow_slope = np.zeros_like(scores[0]), np.zeros_like(follow)
        slope = np.empty_like(scores)
        for i in reversed(range(len(scores))):
            slope[i] = np.exp(ahead[i] + behind - total[:, None])
            if i:
                after = (scores[i] + behind)[:, None, :] + follow
                follow_slope += np.exp(ahead[i - 1][:, :, None] + after - total[:, None, None]).sum(axis=0)
                behind = _log_sum(after, 2)
        rows = np.arange(count)
        right = sum(s[rows, t].sum() for s, t in zip(scores, tags)) + follow[tags[:-1], tags[1:]].sum()
        for s, t in zip(slope, tags):
            s[rows, t] -= 1
        np.add.at(follow_slope, (tags[:-1], tags[1:]), -1)
        slopes = {"follow": follow_slope, "out": np.einsum("tbh,tbk->hk", both, slope), "out_bias": slope.sum(axis=(0, 1))}
        back = slope @ self.parts["out"].T
        x_slope = self._unread("left", x, left_steps, back[:, :, :HIDDEN], slopes) + self._unread("right", x[::-1], right_steps, back[::-1, :, HIDDEN:], slopes)[::-1]
        slopes["chars"] = np.zeros_like(self.parts["chars"])
        np.add.at(slopes["chars"], windows.T, x_slope)
        return float(total.sum() - right) / count, {name: s / count for name, s in slopes.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = EPOCHS) -> list[float]:
        """Learn from tagged windows; returns each epoch's mean loss."""
        rng, step, losses = np.random.default_rng(1), 0, []
        means, squares = ({name: np.zeros_like(p) for name, p in self.parts.items()} for _ in range(2))
        for epoch in range(epochs):
            found = []
            for at in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // BATCH)):
                loss, slopes = self._slopes(windows[at], tags[at])
                found.append(loss)
                step += 1
                for name, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    means[name] = 0.9 * means[name] + 0.1 * slope
                    squares[name] = 0.999 * squares[name] + 0.001 * slope**2
                    rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.parts[name] = (self.parts[name] - rate * means[name] / (np.sqrt(squares[name]) + 1e-8)).astype(np.float32)
            losses.append(float(np.mean(found)))
        return losses

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window as a whole."""
        scores, _ = self._scores(windows)
        follow, best, came = self.parts["follow"] + self.barred, scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + follow
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + s
        path = [best.argmax(axis=1)]
        for c in reversed(came):
            path.append(c[np.arange(len(windows)), path[-1]])
        return np.stack(path[::-1], axis=1)
