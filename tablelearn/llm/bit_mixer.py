"""Logistic mixing of bit predictors.

Each predictor has counted how often a bit was 0 or 1 after the same context. The
mixer adds up their log-odds with weights. Which set of weights it uses is gated by
the longest context known, how often it was met, and whether it was always followed
by the same bit. It learns online: it predicts bits as if they were new, then moves
its weights. An adaptive map at last corrects it by how often it was right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAP_BINS = 32
_OFTEN = 8


def _bins(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return np.clip((np.log(p / (1 - p)) + 12) * (_MAP_BINS / 24), 0, _MAP_BINS - 1).astype(np.int64)


@dataclass
class Mixer:
    """Context counts (two for each slot), weights by gate, and the adaptive map."""

    counts: np.ndarray
    weights: np.ndarray
    hits: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, predictors: int) -> Mixer:
        """Trust the longest context most. Predictors are in order of their contexts' length."""
        gates = (predictors + 1) * _OFTEN * 2
        weights = np.full((gates, predictors + 1), 0.05, dtype=np.float32)
        longest = np.arange(gates) // (2 * _OFTEN)
        weights[longest > 0, longest[longest > 0] - 1] = 0.7
        return cls(counts, weights, np.zeros((gates, _MAP_BINS, 2)))

    def copy(self) -> Mixer:
        return Mixer(self.counts, self.weights.copy(), self.hits.copy())

    def inputs(self, slots: list[np.ndarray], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The predictors' votes and the gate of each bit; with ``own`` bits, one occurrence of each is left out."""
        votes, gate = np.empty((len(slots) + 1, len(slots[0])), dtype=np.float32), np.zeros(len(slots[0]), dtype=np.int64)
        for k, slot in enumerate(slots):
            zero, one = self.counts[2 * slot], self.counts[2 * slot + 1]
            if own is not None:
                zero, one = np.maximum(zero - (1 - own), 0), np.maximum(one - own, 0)
            zero, one = zero.astype(np.float32), one.astype(np.float32)
            votes[k] = np.log((one + 0.03) / (zero + 0.03))
            met = np.flatnonzero(zero + one > 0)
            often = np.minimum(np.log2(zero[met] + one[met]), _OFTEN - 1).astype(np.int64)
            gate[met] = ((k + 1) * _OFTEN + often) * 2 + (np.minimum(zero[met], one[met]) == 0)
        votes[-1] = 0.3
        return votes, gate

    def mixed(self, votes: np.ndarray, gate: np.ndarray) -> np.ndarray:
        total = np.zeros(len(gate), dtype=np.float32)
        for k in range(len(votes)):
            total += self.weights[gate, k] * votes[k]
        return 1 / (1 + np.exp(-np.clip(total, -16, 16)))

    def chance(self, slots: list[np.ndarray]) -> np.ndarray:
        """Probability that each bit is 1, the mixer's word moved halfway to what came true where it said the same."""
        votes, gate = self.inputs(slots)
        p = self.mixed(votes, gate)
        seen = self.hits[gate, _bins(p)]
        true = (seen[:, 1] + 8 * p) / (seen.sum(axis=1) + 8)
        return np.clip((p + true) / 2, 1e-7, 1 - 1e-7)

    def learn(self, bit: np.ndarray, slots: list[np.ndarray], moved: np.ndarray, times: np.ndarray | None = None) -> None:
        """Predict the bits, each seen ``times`` often, and move the weights; ``moved`` remembers how far they went."""
        votes, gate = self.inputs(slots, bit)
        p = self.mixed(votes, gate)
        times = np.ones(len(bit)) if times is None else times
        np.add.at(self.hits, (gate, _bins(p), bit), times)
        error = (bit - p) * times / times.sum()
        for k in range(len(votes)):
            slope = np.bincount(gate, error * votes[k], minlength=len(self.weights))
            moved[:, k] += slope**2
            self.weights[:, k] += 0.03 * slope / np.sqrt(moved[:, k])
