"""Neural regressor per group: one hidden ReLU layer trained with Adam, early stopping on a held-out share.

Used as a grouped fit: each zone's training rows form one bounded group (its daily history),
trained inside ``applyInPandas``; the returned rows carry predictions for every row of the group.
"""

from __future__ import annotations

import numpy as np


def train(x: np.ndarray, y: np.ndarray, hidden: int = 100, max_iter: int = 500, batch: int = 200, lr: float = 1e-3,
          alpha: float = 1e-4, validation: float = 0.1, patience: int = 10, tol: float = 1e-4, seed: int = 42):
    """Weights (w1, b1, w2, b2) of a one-hidden-layer network fitted by mini-batch Adam on squared error.

    A ``validation`` share of the rows is held out; training stops when the held-out score has
    not improved by ``tol`` for ``patience`` epochs, and the best weights seen are returned.
    """
    rng = np.random.default_rng(seed)
    n, p = x.shape
    order = rng.permutation(n)
    n_val = max(1, int(round(validation * n)))
    val, fit = order[:n_val], order[n_val:]
    bound1, bound2 = np.sqrt(6.0 / (p + hidden)), np.sqrt(6.0 / (hidden + 1))
    params = [rng.uniform(-bound1, bound1, (p, hidden)), np.zeros(hidden), rng.uniform(-bound2, bound2, (hidden, 1)), np.zeros(1)]
    m = [np.zeros_like(w) for w in params]
    v = [np.zeros_like(w) for w in params]
    step = 0
    best, best_params, stale = -np.inf, [w.copy() for w in params], 0
    for _ in range(max_iter):
        rng.shuffle(fit)
        for start in range(0, len(fit), batch):
            idx = fit[start:start + batch]
            xb, yb = x[idx], y[idx]
            h = np.maximum(xb @ params[0] + params[1], 0.0)
            out = (h @ params[2] + params[3])[:, 0]
            d_out = (out - yb)[:, None] / len(idx)
            grads = [None, None, h.T @ d_out + alpha * params[2] / len(idx), d_out.sum(axis=0)]
            d_h = (d_out @ params[2].T) * (h > 0)
            grads[0] = xb.T @ d_h + alpha * params[0] / len(idx)
            grads[1] = d_h.sum(axis=0)
            step += 1
            for i, g in enumerate(grads):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                params[i] -= lr * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
        pred = predict(params, x[val])
        sst = ((y[val] - y[val].mean()) ** 2).sum()
        score = 1.0 - ((y[val] - pred) ** 2).sum() / sst if sst > 0 else -((y[val] - pred) ** 2).mean()
        if score > best + tol:
            best, best_params, stale = score, [w.copy() for w in params], 0
        else:
            stale += 1
            if stale >= patience:
                break
    return best_params


def predict(params, x: np.ndarray) -> np.ndarray:
    h = np.maximum(x @ params[0] + params[1], 0.0)
    return (h @ params[2] + params[3])[:, 0]
