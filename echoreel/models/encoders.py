"""Text encoders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from echoreel.models.characters import ngram_hashes


@dataclass(frozen=True)
class HashingEncoder:
    """Encode texts as unit vectors by feature hashing character n-grams (Weinberger et al., 2009).

    Requires no model files or word delimiters, and encodes each text independently. The vectors
    capture lexical rather than semantic similarity.
    """

    dimensions: int = 384
    longest_gram: int = 3

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_indices, hashes = ngram_hashes(texts, self.longest_gram)
        flat_indices = text_indices * self.dimensions + (hashes >> 1) % self.dimensions
        sums = np.bincount(
            flat_indices, (hashes & 1) * 2 - 1, len(texts) * self.dimensions
        )
        vectors = sums.reshape(len(texts), self.dimensions)
        # Avoid zero vectors: the signed features of a very short text can cancel out.
        vectors[~vectors.any(axis=1), 0] = 1
        return _normalize_rows(vectors)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


class OnnxSentenceEncoder:
    """Pretrained ONNX sentence encoder with mean pooling and L2 normalisation.

    ``model_dir`` contains ``model.onnx`` and ``tokenizer.json`` and must exist on every executor,
    for example via ``spark-submit --archives``. Texts longer than ``window`` tokens are split into
    windows and pooled across them instead of being truncated.
    """

    def __init__(self, model_dir: str, window: int = 128, windows_per_call: int = 64):
        self.folder = model_dir
        self.window = window
        self.windows_per_call = windows_per_call
        self._loaded = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_loaded": None}

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        tokenizer, _ = self._load()
        windows, text_indices = [], []
        for text_index, encoding in enumerate(tokenizer.encode_batch(list(texts))):
            segments = [encoding, *encoding.overflowing]
            windows += [segment.ids for segment in segments]
            text_indices += [text_index] * len(segments)
        batch_size = self.windows_per_call
        batches = [
            windows[i : i + batch_size] for i in range(0, len(windows), batch_size)
        ]
        sums = np.vstack([self._token_sums(batch) for batch in batches])
        vectors = np.zeros((len(texts), sums.shape[1]))
        np.add.at(vectors, text_indices, sums)
        return _normalize_rows(vectors)

    def _token_sums(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        _, session = self._load()
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)] = window
            mask[row, : len(window)] = 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        embeddings = session.run(
            None, {i.name: inputs[i.name] for i in session.get_inputs()}
        )[0]
        return (embeddings * mask[:, :, None]).sum(axis=1)

    def _load(self):
        if self._loaded is None:
            try:
                import onnxruntime
                import tokenizers
            except ImportError as error:
                raise ImportError(
                    "A sentence model needs onnxruntime and tokenizers."
                ) from error
            tokenizer = tokenizers.Tokenizer.from_file(
                str(Path(self.folder, "tokenizer.json"))
            )
            tokenizer.no_padding()
            tokenizer.enable_truncation(self.window)
            options = onnxruntime.SessionOptions()
            # Use a single thread because Spark already runs one task per core.
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                str(Path(self.folder, "model.onnx")), options
            )
            self._loaded = tokenizer, session
        return self._loaded
