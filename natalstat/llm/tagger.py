"""A character tagger in numpy: a bidirectional LSTM whose tags a conditional random field joins."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    best = x.max(axis, keepdims=True)
    return np.log(np.exp(x - best).sum(axis)) + best.squeeze(axis)


class Tagger:
    """Tags rows of character classes, all rows of one length."""

    def __init__(self, classes: int, tags: int, hidden: int = 12, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.25, shape).astype(np.float32)
        self.hidden = hidden
        self.p = {"out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p |= {f"{side}_in": draw(classes, 4 * hidden), f"{side}_own": draw(hidden, 4 * hidden)}
            self.p[f"{side}_in"][:, hidden : 2 * hidden] += 1  # remember at first

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states in reading order of ``side``, and what the way back needs."""
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        c, states, kept = h, [], []
        for t in range(x.shape[1]):
            z = self.p[f"{side}_in"][x[:, t]] + h @ self.p[f"{side}_own"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, c = c, f * c + i * new
            kept.append((h, before, i, f, o, new, np.tanh(c)))
            h = o * kept[-1][-1]
            states.append(h)
        return np.stack(states, 1), kept

    def _back(self, side: str, x: np.ndarray, kept: list, slope: np.ndarray, out: dict[str, np.ndarray]) -> None:
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, before, i, f, o, new, tanh_c = kept[t]
            dh = dh + slope[:, t]
            dc = dc + dh * o * (1 - tanh_c**2)
            dz = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - new**2)), 1)
            np.add.at(out[f"{side}_in"], x[:, t], dz)
            out[f"{side}_own"] += h.T @ dz
            dh, dc = dz @ self.p[f"{side}_own"].T, dc * f

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_f = self._run("f", x)
        back, kept_b = self._run("b", x[:, ::-1])
        states = np.concatenate((ahead, back[:, ::-1]), 2)
        return states @ self.p["out"] + self.p["out_bias"], states, kept_f, kept_b

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log-likelihood of the tags ``y``, averaged over rows."""
        score, states, kept_f, kept_b = self._emissions(x)
        length, follow = x.shape[1], self.p["next"]
        ahead, back = [score[:, 0]], [np.zeros_like(score[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + follow, 1) + score[:, t])
            back.append(_log_sum(follow + (score[:, length - t] + back[-1])[:, None], 2))
        back = back[::-1]
        total = _log_sum(ahead[-1], 1)
        share = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None, None])
        out = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + follow + (score[:, t] + back[t])[:, None] - total[:, None, None]
            out["next"] += np.exp(pair).sum(0)
            np.add.at(out["next"], (y[:, t - 1], y[:, t]), -1)
        np.put_along_axis(share, y[:, :, None], np.take_along_axis(share, y[:, :, None], 2) - 1, 2)
        out["out"] = np.einsum("nth,ntk->hk", states, share)
        out["out_bias"] = share.sum((0, 1))
        slope = share @ self.p["out"].T
        self._back("f", x, kept_f, slope[:, :, : self.hidden], out)
        self._back("b", x[:, ::-1], kept_b, slope[:, ::-1, self.hidden :], out)
        return {k: v / len(x) for k, v in out.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, rows: int = 64, rate: float = 0.02, seed: int = 3) -> Tagger:
        """Adam on random rows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(x), rows)
            for k, slope in self._slopes(x[at], y[at]).items():
                slope = np.clip(slope, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.p[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        score = self._emissions(x)[0]
        best, came = score[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.p["next"]
            came.append(ways.argmax(1))
            best = ways.max(1) + score[:, t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], 1)
