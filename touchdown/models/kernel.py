"""Approximate kernel features: a kernel machine becomes a linear one on a few new features.

With landmarks L, a row x is mapped to ``K(x, L) U / sqrt(e)``, where U and e are the eigenvectors
and eigenvalues of ``K(L, L)``. Inner products of mapped rows then approach the kernel, exactly so
between landmarks. The map needs only the landmarks, whose number is fixed, so rows never meet each
other. Directions with a tiny or negative eigenvalue are left out; the sigmoid kernel has negative ones.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Maps travel with the task; workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEGREE = 3
# Eigenvalues below this share of the greatest are left out.
SMALLEST = 1e-8


def kernel(name: str, gamma: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``rbf``: exp(-gamma |a - b|^2); ``poly``: (gamma a.b)^3; ``sigmoid``: tanh(gamma a.b)."""
    inner = a @ b.T
    if name == "rbf":
        return np.exp(-gamma * np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * inner, 0))
    return (gamma * inner) ** DEGREE if name == "poly" else np.tanh(gamma * inner)


@dataclass
class KernelMap:
    """A fitted map; call it with a matrix of rows."""

    name: str
    gamma: float
    landmarks: np.ndarray
    axes: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return kernel(self.name, self.gamma, np.asarray(x, float), self.landmarks) @ self.axes


def fit_map(name: str, gamma: float, landmarks: np.ndarray) -> KernelMap:
    values, vectors = np.linalg.eigh(kernel(name, gamma, landmarks, landmarks))
    kept = values > SMALLEST * np.abs(values).max()
    return KernelMap(name, gamma, landmarks, vectors[:, kept] / np.sqrt(values[kept]))
