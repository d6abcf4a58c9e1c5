"""A gated recurrent language model in numpy: truncated backpropagation, class-factored softmax, scores of whole texts.

Frequent words are dealt into classes by frequency.  The model predicts the
class of the next word and then the word in its class.  All other words share
one class and are told apart by their counts in the corpus, which the caller
adds.  The end of a text has a class of its own.
"""

from __future__ import annotations

import numpy as np

MEMBERS = 64
F4 = np.float32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


class RecurrentModel:
    """Words are numbers: 0 to ``len(counts) - 1`` by falling count, then one for all others and one for the end."""

    def __init__(self, counts: np.ndarray, other: float, ends: float, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.words = len(counts)
        self.classes = -(-self.words // MEMBERS)  # then: others, end
        mass = np.pad(counts, (0, self.classes * MEMBERS - self.words)).reshape(self.classes, MEMBERS).astype(float)
        per_class = np.concatenate([mass.sum(1), [other, ends]])
        self.hidden = hidden
        self.p = {
            "input": rng.normal(0, 0.3, (self.words + 2, 3 * hidden)),
            "back": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
            "to_class": np.zeros((hidden, self.classes + 2)),
            "class_bias": np.log(np.maximum(per_class, 0.1) / max(per_class.sum(), 0.1)),
            "to_word": np.zeros((self.classes, hidden, MEMBERS)),
            # Places without a word have no chance.
            "word_bias": np.where(mass > 0, np.log(np.maximum(mass, 1)), -1e9),
        }
        self.p = {k: v.astype(F4) for k, v in self.p.items()}

    def class_of(self, words: np.ndarray) -> np.ndarray:
        return np.where(words < self.words, words // MEMBERS, words - self.words + self.classes)

    def step(self, words: np.ndarray, h: np.ndarray) -> tuple:
        """The next state, and what it was made of."""
        n = self.hidden
        x, a = self.p["input"][words], h @ self.p["back"]
        gates = _sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
        reset, keep = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * a[:, 2 * n :])
        return new + keep * (h - new), (h, a[:, 2 * n :], reset, keep, new)

    def log_chances(self, h: np.ndarray, words: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word after its state; with ``grads``, gradients are added and those of the states returned."""
        classes = self.class_of(words)
        logs = _log_softmax(h @ self.p["to_class"] + self.p["class_bias"])
        rows = np.arange(len(h))
        out = logs[rows, classes].astype(np.float64)
        back = None
        if grads is not None:
            off = np.exp(logs)
            off[rows, classes] -= 1
            grads["to_class"] += h.T @ off
            grads["class_bias"] += off.sum(0)
            back = off @ self.p["to_class"].T
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[c] : cuts[c + 1]]
            member = words[own] - c * MEMBERS
            logs = _log_softmax(h[own] @ self.p["to_word"][c] + self.p["word_bias"][c])
            out[own] += logs[np.arange(len(own)), member]
            if grads is not None:
                off = np.exp(logs)
                off[np.arange(len(own)), member] -= 1
                grads["to_word"][c] += h[own].T @ off
                grads["word_bias"][c] += off.sum(0)
                back[own] += off @ self.p["to_word"][c].T
        return out, back

    def flat(self) -> np.ndarray:
        """All parameters end to end."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def take(self, flat: np.ndarray) -> None:
        """Puts parameters in place that ``flat`` gave."""
        at = 0
        for k, v in self.p.items():
            self.p[k] = flat[at : at + v.size].reshape(v.shape).astype(F4)
            at += v.size

    def train(self, texts: np.ndarray, since: float = 0, until: float = 1, window: int = 24, fewest: int = 75, rate: float = 0.01) -> None:
        """Learns from all words of texts that lie end to end (as numbers, each text with its end).

        The texts are cut into lanes that are read side by side, in ``fewest``
        updates or more: long texts make more lanes, then more updates, and
        short ones are read again.  Gradients go back over ``window`` words;
        the state goes on into the next window and starts anew with a text.
        The rate falls from start to end of the whole training, of which this
        call is the part from ``since`` to ``until``.
        """
        if not len(texts):
            return
        end, n = self.words + 1, self.hidden
        lanes = int(np.clip(len(texts) // (window * fewest), 32, 512))
        windows = -(-len(texts) // (lanes * window))
        stream = np.append(end, np.resize(texts, lanes * windows * window)).astype(np.int64)
        before, after = stream[:-1].reshape(lanes, -1), stream[1:].reshape(lanes, -1)
        updates = windows * -(-fewest // windows)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for update in range(1, updates + 1):
            at = (update - 1) % windows * window
            if not at:
                h = np.zeros((lanes, n), F4)
            part = np.ascontiguousarray(before[:, at : at + window].T)
            grads, steps, states = {k: np.zeros_like(v) for k, v in self.p.items()}, [], []
            going = (part != end).astype(F4)[:, :, None]
            for t in range(window):
                h, made = self.step(part[t], h * going[t])
                steps.append(made)
                states.append(h)
            _, back = self.log_chances(np.concatenate(states), after[:, at : at + window].T.ravel(), grads)
            back, later = back.reshape(window, lanes, n), np.zeros((lanes, n), F4)
            inputs = np.empty((window, lanes, 3 * n), F4)
            for t in range(window - 1, -1, -1):
                old, a, reset, keep, new = steps[t]
                off = back[t] + later
                inner = off * (1 - keep) * (1 - new * new)
                d_reset = inner * a * reset * (1 - reset)
                d_keep = off * (old - new) * keep * (1 - keep)
                inputs[t] = np.hstack([d_reset, d_keep, inner])
                d_back = np.hstack([d_reset, d_keep, inner * reset])
                grads["back"] += old.T @ d_back
                later = (off * keep + d_back @ self.p["back"].T) * going[t]
            order = np.argsort(part.ravel(), kind="stable")
            words, starts = np.unique(part.ravel()[order], return_index=True)
            grads["input"][words] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], starts)
            size = sum(float((g * g).sum()) for g in grads.values()) ** 0.5 / (lanes * window)
            scale = F4(1 / (lanes * window) / max(1.0, size))
            now = rate * (1 - since - (until - since) * update / (updates + 1))
            for k, g in grads.items():  # Adam
                g *= scale
                first[k] += F4(0.1) * (g - first[k])
                second[k] += F4(0.01) * (g * g - second[k])
                self.p[k] -= F4(now) * (first[k] / F4(1 - 0.9**update)) / (np.sqrt(second[k] / F4(1 - 0.99**update)) + F4(1e-8))

    def score(self, words: np.ndarray, offsets: np.ndarray, rows: int = 1 << 14) -> np.ndarray:
        """Natural log-probability of each text, from its first word to its end.

        Texts are read side by side, the longest first, so that those still
        running stand together; ``rows`` states at a time are then scored.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, ascending = offsets[:-1][order], np.sort(lengths)
        total, h = np.zeros(len(lengths)), np.zeros((len(lengths), self.hidden), F4)
        last = np.full(len(lengths), self.words + 1)
        states, nexts, owners, held = [], [], [], 0
        for t in range(int(lengths.max(initial=0))):
            on = len(lengths) - int(np.searchsorted(ascending, t, "right"))
            h, _ = self.step(last[:on], h[:on])
            last = words[starts[:on] + t]
            states.append(h)
            nexts.append(last)
            owners.append(order[:on])
            held += on
            if held >= rows or t + 1 == ascending[-1]:
                logs, _ = self.log_chances(np.concatenate(states), np.concatenate(nexts))
                total += np.bincount(np.concatenate(owners), logs, len(total))
                states, nexts, owners, held = [], [], [], 0
        return total
