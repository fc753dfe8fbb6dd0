"""The few differentiable pieces the models are made of, with hand-written gradients.

Every layer keeps what its backward pass needs from the last forward pass
and adds its parameter gradients into a shared dict. Shapes: a batch is the
first axis.
"""

from __future__ import annotations

import numpy as np


def xavier(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    bound = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-bound, bound, size=(fan_in, fan_out))


def sigmoid(z: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0, e) / (1.0 + e)


def gate(z: np.ndarray) -> np.ndarray:
    """The sigmoid of a recurrent unit's gates, exact to 1e-16 of 1, in a few operations; changes ``z``."""
    z *= 0.5
    np.tanh(z, out=z)
    z += 1
    z *= 0.5
    return z


def add_grad(grads: dict, name: str, g: np.ndarray) -> None:
    grads[name] = grads[name] + g if name in grads else g


def bce_with_logits(z: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss of logits ``z`` and its gradient."""
    loss = np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))
    return float(loss.mean()), (sigmoid(z) - y) / len(z)


class Linear:
    def __init__(self, name: str):
        self.name = name

    @staticmethod
    def init(params: dict, name: str, rng, fan_in: int, fan_out: int) -> None:
        params[f"{name}.w"] = xavier(rng, fan_in, fan_out)
        params[f"{name}.b"] = np.zeros(fan_out)

    def forward(self, p: dict, x: np.ndarray) -> np.ndarray:
        self.x = x
        return x @ p[f"{self.name}.w"] + p[f"{self.name}.b"]

    def backward(self, p: dict, g: np.ndarray, grads: dict) -> np.ndarray:
        add_grad(grads, f"{self.name}.w", self.x.T @ g)
        add_grad(grads, f"{self.name}.b", g.sum(axis=0))
        return g @ p[f"{self.name}.w"].T


class ReLU:
    def forward(self, x: np.ndarray) -> np.ndarray:
        self.mask = x > 0
        return x * self.mask

    def backward(self, g: np.ndarray) -> np.ndarray:
        return g * self.mask


class Dropout:
    def __init__(self, rate: float):
        self.rate = rate

    def forward(self, x: np.ndarray, rng: np.random.Generator | None) -> np.ndarray:
        if rng is None or self.rate <= 0:
            self.mask = None
            return x
        self.mask = (rng.random(x.shape) >= self.rate) / (1.0 - self.rate)
        return x * self.mask

    def backward(self, g: np.ndarray) -> np.ndarray:
        return g if self.mask is None else g * self.mask


class Tower:
    """relu(L(.)) per width, then one dropout."""

    def __init__(self, name: str, n_layers: int, dropout: float):
        self.layers = [Linear(f"{name}.{i}") for i in range(n_layers)]
        self.relus = [ReLU() for _ in range(n_layers)]
        self.drop = Dropout(dropout)

    @staticmethod
    def init(params: dict, name: str, rng, fan_in: int, widths) -> None:
        for i, w in enumerate(widths):
            Linear.init(params, f"{name}.{i}", rng, fan_in, w)
            fan_in = w

    def forward(self, p, x, rng):
        for lin, relu in zip(self.layers, self.relus):
            x = relu.forward(lin.forward(p, x))
        return self.drop.forward(x, rng)

    def backward(self, p, g, grads):
        g = self.drop.backward(g)
        for lin, relu in zip(reversed(self.layers), reversed(self.relus)):
            g = lin.backward(p, relu.backward(g), grads)
        return g


class BatchNorm:
    """Normalise with batch statistics when training, frozen running statistics when scoring."""

    def __init__(self, name: str, eps: float = 1e-5, momentum: float = 0.1):
        self.name, self.eps, self.momentum = name, eps, momentum

    @staticmethod
    def init(params: dict, state: dict, name: str, width: int) -> None:
        params[f"{name}.gamma"] = np.ones(width)
        params[f"{name}.beta"] = np.zeros(width)
        state[f"{name}.mean"] = np.zeros(width)
        state[f"{name}.var"] = np.ones(width)

    def forward(self, p, state, x, train: bool):
        if train and len(x) > 1:
            mean, var = x.mean(axis=0), x.var(axis=0)
            m = self.momentum
            state[f"{self.name}.mean"] = (1 - m) * state[f"{self.name}.mean"] + m * mean
            state[f"{self.name}.var"] = (1 - m) * state[f"{self.name}.var"] + m * var * len(x) / (len(x) - 1)
        else:
            mean, var = state[f"{self.name}.mean"], state[f"{self.name}.var"]
        self.train = train and len(x) > 1
        self.inv = 1.0 / np.sqrt(var + self.eps)
        self.xhat = (x - mean) * self.inv
        return p[f"{self.name}.gamma"] * self.xhat + p[f"{self.name}.beta"]

    def backward(self, p, g, grads):
        grads[f"{self.name}.gamma"] = grads.get(f"{self.name}.gamma", 0) + (g * self.xhat).sum(axis=0)
        grads[f"{self.name}.beta"] = grads.get(f"{self.name}.beta", 0) + g.sum(axis=0)
        gx = g * p[f"{self.name}.gamma"]
        if not self.train:
            return gx * self.inv
        n = len(g)
        return self.inv / n * (n * gx - gx.sum(axis=0) - self.xhat * (gx * self.xhat).sum(axis=0))


def gather(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return table[ids]


def scatter_add(grads: dict, name: str, shape, ids: np.ndarray, g: np.ndarray) -> None:
    """Accumulate row gradients of an embedding table, kept sparse as (ids, rows)."""
    key = f"{name}@rows"
    ids_list, rows_list = grads.setdefault(key, ([], []))
    ids_list.append(ids.reshape(-1))
    rows_list.append(g.reshape(-1, shape[1]))


def summed_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in ascending order, and the sum of each one's rows."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.add.reduceat(rows[order], starts, axis=0)


class Adam:
    """Adam with bias correction; embedding rows are updated only where they were used."""

    BLOCK = 16384  # values that are updated together, so that they stay in the processor's cache

    def __init__(self, lr: float = 0.001, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.room = np.empty(self.BLOCK)

    def step(self, params: dict, grads: dict, opt: dict) -> None:
        t = opt["t"] = opt.get("t", 0) + 1
        for key, g in grads.items():
            name = key.removesuffix("@rows")
            if f"{name}.m" not in opt:
                opt[f"{name}.m"] = np.zeros_like(params[name])
                opt[f"{name}.v"] = np.zeros_like(params[name])
            whole = params[name], opt[f"{name}.m"], opt[f"{name}.v"]
            if name == key:
                self._move(g, *whole, t)
                continue
            used, total = summed_rows(np.concatenate(g[0]), np.concatenate(g[1]))
            parts = [part[used] for part in whole]
            self._move(total, *parts, t)
            for part, new in zip(whole, parts):
                part[used] = new

    def _move(self, g: np.ndarray, p: np.ndarray, m: np.ndarray, v: np.ndarray, t: float) -> None:
        """Update values and moments in place."""
        root = np.sqrt(1 - self.b2 ** t)
        rate, eps = self.lr * root / (1 - self.b1 ** t), self.eps * root
        flat = [x.reshape(-1) for x in (g, p, m, v)]
        for at in range(0, flat[0].size, self.BLOCK):
            g, p, m, v = (x[at : at + self.BLOCK] for x in flat)
            room = self.room[: len(g)]
            m *= self.b1
            m += np.multiply(g, 1 - self.b1, out=room)
            v *= self.b2
            np.multiply(g, g, out=room)
            room *= 1 - self.b2
            v += room
            np.sqrt(v, out=room)
            room += eps
            np.divide(m, room, out=room)
            room *= rate
            p -= room
