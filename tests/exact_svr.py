"""Exact support vector regression of a few rows, to compare fits with.

Solves the dual by sequential minimal optimisation on the full kernel matrix.
"""

from __future__ import annotations

import numpy as np


def gram(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float) -> np.ndarray:
    """Kernel matrix between the rows of ``a`` and ``b``."""
    if kernel == "linear":
        return a @ b.T
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


def smo(K: np.ndarray, y: np.ndarray, C: float, eps: float, tol: float = 1e-9,
        max_iter: int = 2_000_000) -> tuple[np.ndarray, float]:
    """(β, b) of the SVR dual: prediction f(x) = Σ β_i k(x_i, x) + b."""
    n = len(y)
    if n == 0:
        return np.zeros(0), 0.0
    s = np.concatenate([np.ones(n), -np.ones(n)])
    p = np.concatenate([eps - y, eps + y])
    z = np.zeros(2 * n)
    grad = p.copy()
    idx = np.arange(2 * n)
    diag = np.diag(K)
    for _ in range(max_iter):
        up = ((s > 0) & (z < C)) | ((s < 0) & (z > 0))
        low = ((s > 0) & (z > 0)) | ((s < 0) & (z < C))
        score = -s * grad
        if not up.any() or not low.any():
            break
        i = idx[up][np.argmax(score[up])]
        j = idx[low][np.argmin(score[low])]
        if score[i] - score[j] < tol:
            break
        ii, jj = i % n, j % n
        kii, kjj, kij = diag[ii], diag[jj], K[ii, jj]
        quad = max(kii + kjj - 2.0 * kij, 1e-12)
        # Move along s_i·e_i - s_j·e_j, which keeps sᵀz fixed.
        t = (score[i] - score[j]) / quad
        t_max_i = (C - z[i]) if s[i] > 0 else z[i]
        t_max_j = z[j] if s[j] > 0 else (C - z[j])
        t = min(t, t_max_i, t_max_j)
        di, dj = s[i] * t, -s[j] * t
        z[i] += di
        z[j] += dj
        ki, kj = K[:, ii], K[:, jj]
        qi = s * s[i] * np.concatenate([ki, ki])
        qj = s * s[j] * np.concatenate([kj, kj])
        grad += qi * di + qj * dj
    else:
        raise ArithmeticError(f"the support vector fit of {n} rows did not converge in {max_iter} steps")
    beta = z[:n] - z[n:]
    score = -s * grad
    free = (z > 1e-12) & (z < C - 1e-12)
    if free.any():
        b = float(np.mean(score[free]))
    else:
        up = ((s > 0) & (z < C)) | ((s < 0) & (z > 0))
        low = ((s > 0) & (z > 0)) | ((s < 0) & (z < C))
        b = float((score[up].max() + score[low].min()) / 2.0) if up.any() and low.any() else 0.0
    return beta, b


def objective(K: np.ndarray, beta: np.ndarray, b: float, y: np.ndarray, C: float, eps: float) -> float:
    """Primal objective ½‖w‖² + C·Σ max(0, |y - f(x)| - ε) at the dual solution."""
    f = K @ beta + b
    return float(0.5 * beta @ K @ beta + C * np.maximum(np.abs(y - f) - eps, 0.0).sum())
