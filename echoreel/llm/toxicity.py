"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on a bounded sample of labelled documents, and inference needs no shuffle.
Features come from the text alone: each token, its prefixes and suffix, and its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.llm.arrays import (
    IntegerMap,
    as_lists,
    as_structs,
    hash_byte_ranges,
    mix,
    ragged_indices,
)
from echoreel.llm.crf import ChainWeights, Examples, fit_chain, forward_backward
from echoreel.llm.tables import with_fields
from echoreel.llm.texts import Texts, bounded_slices, make_text_udf
from echoreel.operators.frames import union_by_name

# Training sample limits per class (toxic and clean).
SAMPLE_DOCUMENTS = 5_000
SAMPLE_BYTES = 5 * 2**20
THRESHOLD = 0.5

# A token is a run of ASCII alphanumeric or non-ASCII bytes.
_TOKEN_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_BEGINNINGS, _ENDING = (3, 4, 5, 6, 7), 3
# Minimum toxic-to-clean frequency ratio for a token or prefix to count as a toxicity cue.
_CUE_RATIO = 25
_L2_PENALTY = 0.1
# Number of hash buckets used to sample each class. The byte budget is split evenly across them.
_LANES = 50


class _Tokens:
    """Tokens and token features for a batch of texts."""

    def __init__(self, texts: Texts):
        self.starts, self.ends, self.bounds = texts.words(_TOKEN_BYTES)
        self.rows, positions = ragged_indices(np.diff(self.bounds))
        self.follows = positions > 0
        data = texts.data.lower()
        encoded = pa.array(
            hash_byte_ranges(data, self.starts, self.ends)
        ).dictionary_encode()
        self.spellings = encoded.indices.to_numpy().astype(np.int64)
        example_indices = np.empty(len(encoded.dictionary), np.int64)
        example_indices[self.spellings] = np.arange(len(self.spellings))
        starts = self.starts[example_indices]
        ends = self.ends[example_indices]
        # Hashes of the full token, its prefixes and its suffix, for each distinct token.
        self.forms = [
            encoded.dictionary.to_numpy(),
            *(
                hash_byte_ranges(data, starts, np.minimum(starts + n, ends))
                for n in _BEGINNINGS
            ),
            hash_byte_ranges(data, np.maximum(starts, ends - _ENDING), ends),
        ]

    def features(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each feature template's token offset and its key for every distinct token."""
        templates = [(0, form) for form in self.forms] + [
            (-1, self.forms[0]),
            (1, self.forms[0]),
        ]
        for template_id, (offset, hashes) in enumerate(templates):
            yield offset, (mix(hashes + np.uint64(template_id)) >> np.uint64(1)).view(
                np.int64
            )

    def beside(self, offset: int, values: np.ndarray, fill_value: float) -> np.ndarray:
        """For each token, look up the value of the previous (-1), current (0) or next (1) token."""
        token_values = values[self.spellings]
        if offset == 0:
            return token_values
        has_neighbour = self.follows if offset < 0 else np.roll(self.follows, -1)
        return np.where(has_neighbour, np.roll(token_values, -offset), fill_value)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF tagger that retains only features observed on toxic tokens."""

    numbers: IntegerMap
    weights: ChainWeights

    def marginals(self, tokens: _Tokens) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        feature_weights = np.append(self.weights.features, 0.0)
        by_offset = {}
        for offset, keys in tokens.features():
            by_offset[offset] = (
                by_offset.get(offset, 0.0) + feature_weights[self.numbers[keys]]
            )
        emissions = sum(
            tokens.beside(offset, values, 0.0) for offset, values in by_offset.items()
        )
        emissions += self.weights.bias
        return forward_backward(emissions, self.weights.bond, tokens.follows).marginals


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``toxic_tokens`` and ``toxic_spans`` columns to each document.

    The score is the maximum token toxicity probability, so it does not accumulate over long clean
    texts. A span is a run of tokens with probability at least 0.5, given as ``start`` and exclusive
    ``end`` in code points. A document has spans if and only if it scores 0.5 or more.
    ``toxic_tokens`` is the expected number of toxic tokens.

    Each row is scored independently on its full text, regardless of id. Null or blank text scores
    0. Existing columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    return with_fields(docs, _predict_toxicity(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train the tagger from document-level ``labels`` with ``doc_id`` and ``toxic`` (1 or 0).

    Token labels are inferred first: a token in a toxic document is labelled toxic if it or one of
    its prefixes is far more frequent in toxic text than in clean text, and the difference is
    statistically significant.

    Each class is sampled in id hash order, up to ``sample_documents`` whole documents and
    ``sample_bytes`` in total. Documents larger than 1/50 of the byte budget are skipped. Null
    labels and texts are ignored, and conflicting labels resolve to toxic. If either class has no
    examples, the model predicts nothing as toxic.
    """
    sample = _sample_labeled_docs(docs, labels, sample_documents, sample_bytes)
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    slices = list(bounded_slices(texts))
    batches = [_Tokens(Texts.of(texts[rows])) for rows in slices]
    in_toxic_doc = np.concatenate(
        [toxic[rows][batch.rows] for rows, batch in zip(slices, batches)]
    )
    ends = np.cumsum([len(batch.rows) for batch in batches])
    return _fit_model(
        batches, np.split(_label_toxic_tokens(batches, in_toxic_doc), ends[:-1])
    )


def fit_from_spans(
    texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
) -> ToxicityModel:
    """Train the tagger on manually annotated toxic spans, given as code point offsets."""
    text_batch = Texts.of(pa.array(texts, pa.string()))
    tokens = _Tokens(text_batch)
    starts = text_batch.code_points(tokens.rows, tokens.starts)
    tags = np.zeros(len(starts), bool)
    for first, last, doc_spans in zip(tokens.bounds, tokens.bounds[1:], spans):
        for start, end in doc_spans:
            tags[first:last] |= (start <= starts[first:last]) & (
                starts[first:last] < end
            )
    return _fit_model([tokens], [tags])


def _predict_toxicity(model: ToxicityModel) -> Column:
    def score_batch(texts: Texts) -> pa.Array:
        tokens = _Tokens(texts)
        marginals = model.marginals(tokens)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, tokens.rows, marginals)
        return as_structs(
            score=scores,
            toxic_tokens=np.bincount(tokens.rows, marginals, len(texts)).astype(float),
            toxic_spans=_extract_spans(texts, tokens, marginals >= THRESHOLD),
        )

    schema = "score double, toxic_tokens double, toxic_spans array<struct<start: long, end: long>>"
    return make_text_udf(score_batch, schema)("text")


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = doc_labels.withColumn("turn", F.xxhash64("doc_id"))
    sampled_labels = union_by_name(
        doc_labels.filter(F.col("toxic") == toxic).orderBy("turn").limit(max_documents)
        for toxic in (False, True)
    )
    text_bytes = F.octet_length("text")
    bucket = F.pmod("turn", F.lit(_LANES))
    bucket_window = Window.partitionBy("toxic", bucket).orderBy("turn", "text")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= max_bytes / _LANES)
        .withColumn("bytes_so_far", F.sum(text_bytes).over(bucket_window))
        .filter(F.col("bytes_so_far") <= max_bytes / _LANES)
        .toArrow()
        .sort_by([("turn", "ascending"), ("bytes_so_far", "ascending")])
    )


def _label_toxic_tokens(
    batches: Sequence[_Tokens], in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens in toxic documents that match a toxicity cue.

    Full tokens are tested first, then prefixes from longest to shortest. Each pass counts only
    untagged tokens, so a toxic word does not cause harmless words with its prefix to be tagged.
    """
    tags = np.zeros(len(in_toxic_doc), bool)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return tags
    # Deduplicate by class and trigram, or every word of a heavily duplicated text becomes a cue.
    contexts = in_toxic_doc.astype(np.uint64)
    for offset in (-1, 0, 1):
        contexts = mix(contexts) + np.concatenate(
            [b.beside(offset, b.forms[0], 0) for b in batches]
        )
    unique_indices = np.unique(contexts, return_index=True)[1]
    for form_index in (0, *range(len(_BEGINNINGS), 0, -1)):
        hashes = np.concatenate(
            [batch.forms[form_index][batch.spellings] for batch in batches]
        )
        form_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        untagged = unique_indices[~tags[unique_indices]]
        total = np.bincount(form_ids[untagged], minlength=form_ids.max() + 1)
        toxic = np.bincount(form_ids[untagged], in_toxic_doc[untagged], len(total))
        tags |= _is_toxic_cue(
            toxic, total - toxic, in_toxic_doc[unique_indices].mean()
        )[form_ids]
    return tags & in_toxic_doc


def _is_toxic_cue(toxic: np.ndarray, clean: np.ndarray, prior: float) -> np.ndarray:
    """Flag forms that meet ``_CUE_RATIO`` and pass a log-likelihood ratio test against ``prior``.

    The test corrects for multiple comparisons across all forms that are at least as frequent.
    """
    total = np.maximum(toxic + clean, 1)
    llr = sum(
        count * np.log(np.maximum(count, 1) / (total * expected_rate))
        for count, expected_rate in ((toxic, prior), (clean, 1 - prior))
    )
    num_tests = len(total) - np.sort(total).searchsorted(total)
    return (llr > np.log(num_tests) + 2) & (
        toxic * (1 - prior) >= _CUE_RATIO * clean * prior
    )


def _fit_model(batches: Sequence[_Tokens], tags: Sequence[np.ndarray]) -> ToxicityModel:
    toxic_feature_keys = [
        tokens.beside(offset, keys, -1)[is_toxic]
        for tokens, is_toxic in zip(batches, tags)
        for offset, keys in tokens.features()
    ]
    vocab = np.setdiff1d(np.concatenate(toxic_feature_keys), -1).tolist()
    key_to_id = IntegerMap(
        {key: feature_id for feature_id, key in enumerate(vocab)}, -1
    )
    if not vocab:
        return ToxicityModel(key_to_id, ChainWeights(np.zeros(0), -np.inf, 0.0))

    def build_examples(tokens: _Tokens, is_toxic: np.ndarray) -> Examples:
        active = np.stack(
            [tokens.beside(o, key_to_id[keys], -1) for o, keys in tokens.features()]
        ).T
        positions = np.nonzero(active >= 0)[0]
        features = active[active >= 0]
        return Examples(
            tokens.follows,
            is_toxic,
            positions.astype(np.int32),
            features.astype(np.int32),
        )

    return ToxicityModel(
        key_to_id,
        fit_chain(list(map(build_examples, batches, tags)), len(vocab), _L2_PENALTY),
    )


def _extract_spans(texts: Texts, tokens: _Tokens, is_toxic: np.ndarray) -> pa.ListArray:
    continues_span = is_toxic & np.roll(is_toxic, 1) & tokens.follows
    is_start = is_toxic & ~continues_span
    is_end = is_toxic & ~np.roll(continues_span, -1)
    rows = tokens.rows[is_start]
    start, end = texts.code_points(
        rows, np.stack([tokens.starts[is_start], tokens.ends[is_end]])
    )
    return as_lists(
        as_structs(start=start, end=end), rows.searchsorted(np.arange(len(texts) + 1))
    )
