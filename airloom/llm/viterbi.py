"""Viterbi decoding of word sequences with a fixed penalty for each label transition."""

import numpy as np

_CHUNK_WORDS = 64


def _run_forward_pass(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and word, relative to that word's top score.

    The words are split into chunks that are processed in parallel from a guessed initial state. A
    chunk is recomputed until its initial state matches the previous chunk's final state. The score
    gap carried between words is capped by the switch penalty, so this converges quickly, usually
    in two passes. The result is exact.
    """
    (num_words, num_labels), padding = scores.shape, -len(scores) % _CHUNK_WORDS
    emissions = np.pad(scores, ((0, padding), (0, 0))).reshape(
        -1, _CHUNK_WORDS, num_labels
    )
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0))
    switch_scores = np.pad(switch_scores, (0, padding)).reshape(-1, _CHUNK_WORDS).T
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_idx = np.arange(emissions.shape[2])
    while len(stale_idx):
        state = initial_states.take(stale_idx, axis=1)
        updated = emissions.take(stale_idx, axis=2)
        for step_scores, switch_score in zip(
            updated, switch_scores.take(stale_idx, axis=1)
        ):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_idx] = updated
        final_states = np.maximum(path_scores[-1, :, :-1], switch_scores[0, 1:])
        stale_idx = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def decode_spans(
    scores: np.ndarray, text_starts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi over ``scores[word, label]`` and return each span's start index and label.

    ``text_starts`` holds the index of each text's first word, where a span starts without penalty.
    """
    switch_scores = np.full(len(scores), -penalty, scores.dtype)
    switch_scores[text_starts] = 0
    spans, end = [], len(scores)
    if end:
        path_scores = _run_forward_pass(scores, switch_scores)
        backpointers = np.zeros(path_scores.shape, np.int32)
        backpointers[:, 1:] = (path_scores[:, :-1] <= switch_scores[1:]) * np.arange(
            1, end, dtype=np.int32
        )
        np.maximum.accumulate(backpointers, axis=1, out=backpointers)
    while end:
        label = path_scores[:, end - 1].argmax()
        end = backpointers[label, end - 1]
        spans.append((end, label))
    return tuple(np.array(spans[::-1], np.int64).reshape(-1, 2).T)
