"""Count greedy WordPiece tokens in linear time without materializing the tokens.

The automaton implements LinMaxMatch (Song et al., 2021) over a vocabulary trie. When a node has no
transition for the next byte, its failure link leads to the suffix left after popping the longest
matching pieces. The number of popped pieces is precomputed, and no byte is read twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from echoreel.llm.arrays import as_structs, row_sums
from echoreel.llm.pieces import open_sentencepiece, ordinary_pieces
from echoreel.llm.tables import with_fields
from echoreel.llm.texts import Texts, make_text_udf

# Trie roots for word-initial and continuation pieces, and the dead state.
_BEGIN, _CONTINUE, _STUCK = 0, 1, -1


class WordPieceAutomaton:
    """A trie of pieces, with failure links and the number of pieces that each link pops."""

    def __init__(self, prefixes: Iterable[str], continuations: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_BEGIN, prefixes), (_CONTINUE, continuations)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._steps = {
            parent << 8 | byte: child
            for parent, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failures = [_STUCK] * len(children)
        self._pops = [0] * len(children)
        bfs_queue = deque([_BEGIN, _CONTINUE])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for byte, node in children[parent].items():
                bfs_queue.append(node)
                if node in terminal_nodes:
                    self._failures[node], self._pops[node] = _CONTINUE, 1
                else:
                    self._failures[node], num_popped = self._read(
                        self._failures[parent], [byte]
                    )
                    self._pops[node] = self._pops[parent] + num_popped

    @classmethod
    def from_vocabulary_file(cls, path: str, marker: str = "##") -> WordPieceAutomaton:
        """Load a vocabulary with one piece per line. Continuation pieces start with ``marker``."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(
            pieces,
            [piece[len(marker) :] for piece in pieces if piece.startswith(marker)],
        )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> WordPieceAutomaton:
        """Load a SentencePiece model. Single characters and space-prefixed pieces start words."""
        pieces = ordinary_pieces(open_sentencepiece(path))
        prefixes = [
            p.removeprefix(" ") for p in pieces if p.startswith(" ") or len(p) == 1
        ]
        return cls(prefixes, [piece for piece in pieces if not piece.startswith(" ")])

    def count(self, word: bytes) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenized."""
        node, num_pieces = self._read(_BEGIN, word)
        while node not in (_CONTINUE, _STUCK):
            node, num_pieces = self._failures[node], num_pieces + self._pops[node]
        return num_pieces if node == _CONTINUE else 0

    def _read(self, node: int, word: Iterable[int]) -> tuple[int, int]:
        """Consume bytes starting at ``node``; return the final node and number of popped pieces."""
        get_transition, num_pieces = self._steps.get, 0
        for byte in word:
            while (next_node := get_transition(node << 8 | byte)) is None:
                if node == _STUCK:
                    return _STUCK, 0
                node, num_pieces = self._failures[node], num_pieces + self._pops[node]
            node = next_node
        return node, num_pieces


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add each text's ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts are never
    truncated, and null or blank texts have counts of 0. Rows are processed independently,
    regardless of id. Other columns pass through unless they share a name with an output column.
    Empty input produces empty output.
    """

    def count_batch(texts: Texts) -> pa.Array:
        words = texts.words()
        bounds = np.concatenate(
            [[0], np.stack([words.starts, words.ends], axis=1).ravel()]
        )
        gaps_and_words = Texts(texts.data, bounds).to_column()
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        counts = np.fromiter(
            map(automaton.count, encoded.dictionary.to_numpy(False)), np.int64
        )
        tokens_per_word = counts[encoded.indices.to_numpy()]
        return as_structs(
            n_words=np.diff(words.bounds),
            n_tokens=row_sums(np.maximum(tokens_per_word, 1), words.bounds),
            n_unknown=row_sums(tokens_per_word == 0, words.bounds),
        )

    count_udf = make_text_udf(
        count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return with_fields(docs, count_udf("text"))
