"""Encode documents to SentencePiece ids with BPE-dropout, and decode them back to text.

BPE-dropout (Provilkov et al., 2020) exposes a model to many segmentations of the same words. Its
randomness comes from a hash of the seed, document and position, so ids are deterministic across
task retries and clusters. Documents are encoded within their partitions, without a shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.llm.arrays import (
    IntegerMap,
    as_lists,
    as_structs,
    counts_to_offsets,
    leading_bytes,
)
from echoreel.llm.merges import EMPTY_SLOT, Merges
from echoreel.llm.tables import with_fields
from echoreel.llm.texts import Texts, make_text_udf

DROPOUT = 0.1
MODEL_FILE = "piece_bpe_32k.model"
# The symbol SentencePiece uses for a space inside a piece.
SPACE_MARK = "▁"


def open_sentencepiece(path: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model, by default ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def ordinary_pieces(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Map piece text to id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in ids}


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback.

    Texts are not normalised, and each is prefixed with a space, as such models expect. Without
    dropout the ids match SentencePiece's, except that a literal ``SPACE_MARK`` is encoded as bytes,
    since it would otherwise decode to a space.
    """

    surfaces: pa.Array
    single_bytes: np.ndarray
    characters: IntegerMap
    joinable: np.ndarray
    merges: Merges

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file. Executors do not need access to the file."""
        model = open_sentencepiece(path)
        vocab = ordinary_pieces(model)
        fallback_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if len(model) > EMPTY_SLOT or not all(map(model.is_byte, fallback_ids)):
            raise ValueError(
                "The model must have byte fallback and under a million pieces."
            )
        id_to_bytes = {i: text.encode() for text, i in vocab.items()}
        joinable = np.zeros((256, 256), bool)
        joinable[
            tuple(zip(*{pair for s in id_to_bytes.values() for pair in zip(s, s[1:])}))
        ] = True
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(fallback_ids)}
        ascii_ids = [vocab.get(chr(byte), fallback_ids[byte]) for byte in range(128)]
        char_ids = {
            int.from_bytes(id_to_bytes[i], "little"): i
            for c, i in vocab.items()
            if len(c) == 1
        }
        merge_rules = {
            (vocab[text[:split]], vocab[text[split:]]): i
            for text, i in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        ranks = np.unique(
            [-model.get_score(i) for i in range(len(model))], return_inverse=True
        )[1]
        return cls(
            surfaces=pa.array(
                [id_to_bytes.get(i, b"") for i in range(len(model))], pa.large_binary()
            ),
            single_bytes=np.array(ascii_ids + fallback_ids[128:]),
            characters=IntegerMap(char_ids, EMPTY_SLOT),
            joinable=joinable.ravel(),
            merges=Merges(merge_rules, ranks.tolist()),
        )

    def encode(self, texts: Texts, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text to piece ids, using its random 64-bit key to seed dropout."""
        non_empty = np.diff(texts.bounds) > 0
        data = np.insert(
            np.frombuffer(texts.data, np.uint8), texts.bounds[:-1][non_empty], ord(" ")
        )
        bounds = texts.bounds + counts_to_offsets(non_empty)
        symbols = self._characters(data)
        offsets = np.flatnonzero(symbols != EMPTY_SLOT)
        symbols = symbols[offsets]
        bounds = offsets.searchsorted(bounds)

        # No merge can cross a byte pair that does not occur in any piece.
        is_segment_start = ~self.joinable[
            data[offsets - 1].astype(np.intp) << 8 | data[offsets]
        ]
        is_segment_start[bounds[:-1][non_empty]] = True
        position_keys = np.repeat(keys - bounds[:-1], np.diff(bounds)) + np.arange(
            len(symbols)
        )
        self.merges.apply(
            symbols,
            position_keys.view(np.uint64),
            np.flatnonzero(is_segment_start),
            dropout,
        )
        piece_indices = np.flatnonzero(symbols != EMPTY_SLOT)
        return as_lists(
            symbols[piece_indices].astype(np.int32), piece_indices.searchsorted(bounds)
        )

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping ids that have no surface form."""
        ids = pieces.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        parts = Texts.of(self.surfaces.take(pc.if_else(in_vocab, ids, None)))
        bounds = counts_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        decoded = Texts(parts.data, parts.bounds[bounds]).to_column()
        without_prefix = pc.binary_slice(decoded, 1, len(parts.data) + 1)
        return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)

    def _characters(self, data: np.ndarray) -> np.ndarray:
        """Return one symbol per byte. In-vocabulary characters have an id on the first byte only."""
        symbols = self.single_bytes[data]
        starts = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0).astype(int)
        char_keys = leading_bytes(data.tobytes(), starts, starts + lengths).view(
            np.int64
        )
        ids = self.characters[char_keys]
        in_vocab = ids != EMPTY_SLOT
        symbols[starts[in_vocab]] = ids[in_vocab]
        for offset in (1, 2, 3):
            symbols[starts[in_vocab & (lengths > offset)] + offset] = EMPTY_SLOT
        return symbols


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = DROPOUT,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Add each text's ``piece_ids`` and a ``lossless`` flag for whether they decode back to it.

    Each candidate merge is skipped with probability ``dropout``. The ids depend only on the text,
    ``seed`` and the nullable ``key``, so duplicate rows get the same ids and a new seed gives a new
    epoch. Texts are never truncated. An empty text yields no ids, and a null text yields null.
    Other columns pass through unless their names collide with the new ones. Empty input yields
    empty output.
    """

    def encode(texts: Texts, keys: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy(), dropout)
        return as_structs(
            piece_ids=ids, lossless=pc.equal(model.decode(ids), texts.to_column())
        )

    encode_udf = make_text_udf(encode, "piece_ids array<int>, lossless boolean")
    encoded = with_fields(docs, encode_udf("text", F.xxhash64(F.lit(seed), key)))
    return encoded.withColumn(
        "piece_ids", F.when(F.col("text").isNotNull(), F.col("piece_ids"))
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into ``text``. A null array yields null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes, which a model may
    generate, are replaced with U+FFFD.
    """

    def decode(pieces: pa.Array) -> pa.Array:
        return model.decode(pieces).cast(pa.binary())

    text = F.make_valid_utf8(F.arrow_udf(decode, "binary")("piece_ids").cast("string"))
    return encoded.withColumn("text", F.when(F.col("piece_ids").isNotNull(), text))
