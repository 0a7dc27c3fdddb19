"""A small linear-chain conditional random field, trained and decoded in numpy.

A token is described by a fixed number of feature ids; every feature id has a
weight for each label, and each pair of neighbouring labels has one. Many
sequences are handled side by side: they are sorted by length, and step ``t``
works on all sequences that have a token ``t``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Crf(NamedTuple):
    """``emit``: feature id x label; ``move``: label x next label; ``start``: first label."""

    emit: np.ndarray
    move: np.ndarray
    start: np.ndarray


def _by_length(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence starts in order of falling length, those lengths, and how many have a token t."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    return first[:-1][order], size, active


def decode(model: Crf, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Most likely label of every token (Viterbi).

    ``features``: token x feature ids; ``first``: number of each sequence's
    first token, with the token count at the end.
    """
    labels = np.zeros(len(features), dtype=np.int64)
    if not len(features):
        return labels
    score = model.emit[features].sum(axis=1)
    at, size, active = _by_length(first)
    back = np.zeros(score.shape, dtype=np.int8)
    best = score[at[: active[0]]] + model.start
    final = np.zeros(active[0], dtype=np.int64)
    for t in range(1, len(active) + 1):
        n = active[t] if t < len(active) else 0
        final[n : len(best)] = best[n:].argmax(axis=1)
        if not n:
            break
        ways = best[:n, :, None] + model.move
        back[at[:n] + t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + score[at[:n] + t]
    now = np.zeros(0, dtype=np.int64)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        now = np.concatenate([now, final[len(now) : n]])
        labels[at[:n] + t] = now
        now = back[at[:n] + t, now].astype(np.int64)
    return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def train(
    features: np.ndarray,
    first: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    allowed: np.ndarray,
    rounds: int = 150,
    rate: float = 0.1,
    decay: float = 1e-3,
) -> Crf:
    """Maximum penalised likelihood by gradient steps with per-weight scaling.

    ``allowed`` (labels + 1 x labels) says which label may follow which; its
    last row says which may come first.
    """
    k = allowed.shape[1]
    banned = np.where(allowed, 0.0, -1e4)
    shapes = [(n_features, k), (k, k), (1, k)]
    weights = [np.zeros(s) for s in shapes]
    means, squares = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    at, _, active = _by_length(first)
    gold = np.eye(k)[labels]
    for step in range(1, rounds + 1):
        emit, move, start = weights[0], weights[1] + banned[:-1], weights[2][0] + banned[-1]
        score = emit[features].sum(axis=1)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        for t, n in enumerate(active):
            rows = at[:n] + t
            ahead[rows] = score[rows] + (start if t == 0 else _log_sum(ahead[rows - 1][:, :, None] + move, 1))
        for t in range(len(active) - 2, -1, -1):
            rows = at[: active[t + 1]] + t
            behind[rows] = _log_sum(move + (score[rows + 1] + behind[rows + 1])[:, None, :], 2)
        total = np.repeat(_log_sum(ahead[first[:-1]] + behind[first[:-1]], 1), np.diff(first))
        node = np.exp(ahead + behind - total[:, None])
        grads = [np.zeros(s) for s in shapes]
        for column in features.T:
            np.add.at(grads[0], column, node - gold)
        inner = np.setdiff1d(np.arange(len(features)), first[:-1])
        edge = np.exp(
            ahead[inner - 1][:, :, None] + move + (score[inner] + behind[inner] - total[inner, None])[:, None, :]
        )
        grads[1] = edge.sum(axis=0) - np.einsum("ni,nj->ij", gold[inner - 1], gold[inner])
        grads[2] = (node - gold)[first[:-1]].sum(axis=0, keepdims=True)
        for w, g, m, s in zip(weights, grads, means, squares):
            g = g / len(first) + decay * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Crf(weights[0], weights[1] + banned[:-1], weights[2][0] + banned[-1])
