"""Per-task scoring of a block of questions against one partition of the corpus.

Both inputs have ``embedding`` and ``search_group`` columns; a question is only compared with corpus
rows in the same group. Questions also have ``search_k``, the number of hits to return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echoreel.operators.matrices import (
    from_matrix,
    slice_batches,
    is_valid_norm,
    positions_by_value,
    squared_norms,
    to_matrix,
)

GROUP = "search_group"
K_COLUMN = "search_k"

_ROWS_PER_MATMUL = 1_024
# Well above the rounding error of a matrix product, but well below any meaningful score difference.
_ROUNDING_TOLERANCE = 1e-11


class Cosine:
    """Cosine similarity; higher scores are closer."""

    descending = True

    @staticmethod
    def admits(vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors that can be scored (finite and nonzero)."""
        return is_valid_norm(squared_norms(vectors))

    @staticmethod
    def estimate(
        questions: np.ndarray, corpus: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise similarities from one matrix product, and per-row rounding bounds."""
        scores = (questions / np.sqrt(squared_norms(questions))[:, None]) @ corpus.T
        scores /= np.sqrt(squared_norms(corpus))
        return scores, np.full(len(questions), _ROUNDING_TOLERANCE)

    @staticmethod
    def exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the row-wise cosine similarity of ``left`` and ``right``."""
        norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        return np.clip((left * right).sum(axis=1) / norms, -1, 1)


class SquaredDistance:
    """Squared Euclidean distance; lower scores are closer."""

    descending = False

    @staticmethod
    def admits(vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors that can be scored (finite)."""
        return np.isfinite(squared_norms(vectors))

    @staticmethod
    def estimate(
        questions: np.ndarray, corpus: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negated pairwise squared distances, and per-row rounding bounds."""
        question_sq_norms = squared_norms(questions)
        corpus_sq_norms = squared_norms(corpus)
        scores = (2 * questions) @ corpus.T
        scores -= corpus_sq_norms
        scores -= question_sq_norms[:, None]
        return scores, _ROUNDING_TOLERANCE * (question_sq_norms + corpus_sq_norms.max())

    @staticmethod
    def exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the row-wise squared distance between ``left`` and ``right``."""
        return ((left - right) ** 2).sum(axis=1)


Metric = type[Cosine] | type[SquaredDistance]


@dataclass(frozen=True)
class _ScoringBatch:
    """Question indices and vectors, paired with corpus rows and vectors from the same group."""

    askers: np.ndarray
    asked: np.ndarray
    rows: pa.RecordBatch
    corpus: np.ndarray


def _iter_scoring_batches(
    questions: pa.Table, batches: Iterable[pa.RecordBatch], metric: Metric
) -> Iterator[_ScoringBatch]:
    """Yield batches that cover each valid question-corpus pair within a group exactly once."""
    questions_by_group = positions_by_value(questions[GROUP])

    def take_valid(
        vectors: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matrix = to_matrix(
            vectors if len(indices) == len(vectors) else vectors.take(indices)
        )
        is_valid = metric.admits(matrix)
        return (
            (indices, matrix)
            if is_valid.all()
            else (indices[is_valid], matrix[is_valid])
        )

    column = questions["embedding"]
    embeddings = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    for batch in slice_batches(batches):
        for group, corpus_idx in positions_by_value(batch[GROUP]).items():
            if group not in questions_by_group:
                continue
            corpus_idx, corpus_vectors = take_valid(batch["embedding"], corpus_idx)
            if len(corpus_idx):
                rows = batch.drop_columns([GROUP, "embedding"]).take(corpus_idx)
                # Only the questions for one matrix product are held in double precision at a time.
                for chunk in _row_slices(len(questions_by_group[group])):
                    question_idx, question_vectors = take_valid(
                        embeddings, questions_by_group[group][chunk]
                    )
                    if len(question_idx):
                        yield _ScoringBatch(
                            question_idx, question_vectors, rows, corpus_vectors
                        )


def _row_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_MATMUL)
        for start in range(0, num_rows, _ROWS_PER_MATMUL)
    )


def _index_within_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each sorted value's zero-based index within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


@dataclass(frozen=True)
class TopKScorer:
    """Select the top ``k`` corpus rows per question, with their other columns and a ``score``.

    Matrix multiplication is fast, but its rounding depends on a vector's position in the matrix, so
    identical vectors may not tie. It is therefore only used to select candidates, which are then
    rescored pair by pair to make scores and ties independent of partitioning.
    """

    metric: Metric
    question_keys: Sequence[str]
    corpus_keys: Sequence[str]

    def __call__(
        self, questions: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table | None:
        k = questions[K_COLUMN].to_numpy()
        # Running lower bound on the similarity of each question's k-th best hit.
        thresholds = np.full(len(questions), -np.inf)
        candidates, pending_count = [], 0
        for batch in _iter_scoring_batches(questions, batches, self.metric):
            candidates.append(
                self._scored(batch, *self._shortlist(batch, k, thresholds))
            )
            pending_count += len(candidates[-1]) + 1
            if pending_count > 2 * k.sum():
                candidates = [self._best(candidates, k)]
                pending_count = 0
        if not candidates:
            return None
        top_hits = self._best(candidates, k)
        for position, name in enumerate(self.question_keys):
            top_hits = top_hits.add_column(
                position, name, questions[name].take(top_hits["asker"])
            )
        return top_hits.drop_columns("asker")

    def _shortlist(
        self, batch: _ScoringBatch, k: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates' question and corpus indices, updating ``thresholds`` in place."""
        k = k[batch.askers]
        cutoff = thresholds[batch.askers]
        eligible_idx = self._contenders(batch, k.max())
        scores, tolerance = self.metric.estimate(
            batch.asked, batch.corpus[eligible_idx]
        )
        max_k = min(k.max(), scores.shape[1])
        top_scores = np.sort(np.partition(scores, -max_k, axis=1)[:, -max_k:], axis=1)
        kth = top_scores[np.arange(len(k)), -np.minimum(k, max_k)]
        thresholds[batch.askers] = cutoff = np.where(
            k <= max_k, np.maximum(cutoff, kth - tolerance), cutoff
        )
        flat_idx = np.flatnonzero(scores >= (cutoff - tolerance)[:, None])
        question_idx, corpus_idx = np.divmod(flat_idx, scores.shape[1])
        return question_idx, np.arange(len(batch.corpus))[eligible_idx][corpus_idx]

    def _contenders(self, batch: _ScoringBatch, k: int) -> np.ndarray | slice:
        """Select at most ``k`` rows per distinct vector; duplicates tie, so the lowest keys win."""
        if np.unique(batch.corpus.sum(axis=1), return_counts=True)[1].max() <= k:
            return slice(None)
        by_key = pc.sort_indices(batch.rows, self._key_order()).to_numpy()
        binary_type = pa.binary(batch.corpus[0].nbytes)
        buffer = pa.py_buffer(batch.corpus[by_key])
        vectors = pa.Array.from_buffers(binary_type, len(by_key), [None, buffer])
        codes = vectors.dictionary_encode().indices.to_numpy()
        by_code = codes.argsort(kind="stable")
        return by_key[by_code[_index_within_group(codes[by_code]) < k]]

    def _scored(
        self, batch: _ScoringBatch, question_idx: np.ndarray, corpus_idx: np.ndarray
    ) -> pa.Table:
        scores = np.empty(len(question_idx))
        for chunk in _row_slices(len(question_idx)):
            scores[chunk] = self.metric.exact(
                batch.asked[question_idx[chunk]], batch.corpus[corpus_idx[chunk]]
            )
        hits = pa.table(batch.rows.take(corpus_idx)).append_column(
            "score", pa.array(scores)
        )
        return hits.append_column("asker", pa.array(batch.askers[question_idx]))

    def _best(self, candidates: list[pa.Table], k: np.ndarray) -> pa.Table:
        by_score = ("score", "descending" if self.metric.descending else "ascending")
        hits = pa.concat_tables(candidates)
        order = pc.sort_indices(
            hits, [("asker", "ascending"), by_score, *self._key_order()]
        )
        question_idx = hits["asker"].take(order).to_numpy()
        return hits.take(
            order.filter(_index_within_group(question_idx) < k[question_idx])
        )

    def _key_order(self) -> list[tuple[str, str]]:
        return [(name, "ascending") for name in self.corpus_keys]


@dataclass(frozen=True)
class CosineSummary:
    """Compute the moments, minimum and top ``k`` (``leading``) of each question's cosine scores."""

    question_keys: Sequence[str]
    k: int

    def __call__(
        self, questions: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        count, mean, m2 = np.zeros((3, len(questions)))
        min_scores = np.full(len(questions), np.inf)
        top_scores = np.full((len(questions), self.k), -np.inf)
        for batch in _iter_scoring_batches(questions, batches, Cosine):
            idx, batch_count = batch.askers, len(batch.corpus)
            scores, _ = Cosine.estimate(batch.asked, batch.corpus)
            # Pairwise mean and variance update from Chan, Golub and LeVeque (1979).
            delta = scores.mean(axis=1) - mean[idx]
            weight = batch_count / (count[idx] + batch_count)
            m2[idx] += scores.var(axis=1) * batch_count + delta**2 * count[idx] * weight
            mean[idx] += delta * weight
            count[idx] += batch_count
            min_scores[idx] = np.minimum(min_scores[idx], scores.min(axis=1))
            combined = np.hstack([top_scores[idx], scores])
            top_scores[idx] = np.partition(combined, -self.k, axis=1)[:, -self.k :]
        stats = {"count": count, "mean": mean, "squares": m2, "lowest": min_scores}
        keys = {name: questions[name] for name in self.question_keys}
        return pa.table({**keys, **stats, "leading": from_matrix(top_scores)}).filter(
            count > 0
        )
