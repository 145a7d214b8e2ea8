"""Extract nouns from text that has no spaces between words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.json_values import evaluate_once
from echoreel.functions.numbers import or_zero, total
from echoreel.functions.text import or_empty
from echoreel.models import Analyzer
from echoreel.models.analyzers import NOUN, SCRIPT_RUN_PATTERN, analyze_by_script
from echoreel.models.characters import CODE_POINT_BITS, code_points
from echoreel.operators.joins import salted_join
from echoreel.operators.matrices import to_lists
from echoreel.session import materialize

# Broadcast threshold for a lexicon, in total characters across all surface and base forms.
BROADCAST_LEXICON_CHARACTERS = 4_000_000

_ANALYSIS_SCHEMA = "nouns array<string>, token_count int"


def extract_terms(df: DataFrame, text_col: str, analyzer: Analyzer) -> DataFrame:
    """Tokenise text with ``analyzer`` and add ``nouns`` (base forms) and ``token_count`` columns.

    ``analyze_by_script`` runs as Spark SQL. Any other analyser runs once per distinct text, and its
    results are attached with a salted join, since common phrases skew the join key.
    """
    if analyzer is analyze_by_script:
        return _with_analysis_columns(df, _split_by_script(or_empty(text_col)))

    def analyze_text(text: str) -> tuple[list[str], int]:
        tokens = list(analyzer(text))
        return [
            base_form for base_form, word_class in tokens if word_class == NOUN
        ], len(tokens)

    @F.arrow_udf(_ANALYSIS_SCHEMA)
    def analyze_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("nouns", pa.list_(pa.string())), ("token_count", pa.int32())]
        )
        return pa.array(map(analyze_text, texts.to_pylist()), result_type)

    keyed = materialize(df, "texts").withColumn("_text", or_empty(text_col))
    text_counts = keyed.groupBy("_text").count()
    analyzed = materialize(
        text_counts.withColumn("_terms", analyze_udf("_text")), "analysed_texts"
    )
    # Rows may be exact duplicates, so derive the salt from the file name and row index.
    salted = keyed.withColumn(
        "_place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    joined = salted_join(
        salted, analyzed.drop("count"), ["_text"], ["_place"], counts=analyzed
    )
    return joined.select(*df.columns, "_terms.*")


def extract_nouns(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    key: str = "comment_id",
    broadcast_threshold: int = BROADCAST_LEXICON_CHARACTERS,
) -> DataFrame:
    """Like ``extract_terms``, with a lexicon of ``surface``, ``base_form`` and ``word_class``.

    Tokenises left to right by greedy longest match, skipping a character when no surface form
    matches. A lexicon that is too large to broadcast is joined instead, which requires a unique
    ``key`` in ``df``.
    """
    entries = lexicon.where(F.col("surface") != "").select(
        "surface", F.when(F.col("word_class") == NOUN, F.col("base_form")).alias("noun")
    )
    total_chars = entries.agg(
        total(F.length("surface") + or_zero(F.length("noun")))
    ).first()[0]
    if total_chars > broadcast_threshold:
        return _match_by_join(df, text_col, entries, key)
    return _match_by_trie(df, text_col, entries.toArrow())


def _with_analysis_columns(df: DataFrame, analysis: Column) -> DataFrame:
    return df.withColumn("_found", analysis).select(*df.columns, "_found.*")


def _split_by_script(text: Column) -> Column:
    def to_base_form(token: Column) -> Column:
        has_long_vowel_suffix = (F.length(token) > 3) & token.endswith("ー")
        return F.when(
            has_long_vowel_suffix, F.left(token, F.length(token) - 1)
        ).otherwise(token)

    def analyze_tokens(tokens: Column) -> Column:
        nouns = F.transform(F.array_remove(tokens, ""), to_base_form)
        return F.struct(nouns.alias("nouns"), F.size(tokens).alias("token_count"))

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(SCRIPT_RUN_PATTERN), 1), analyze_tokens
    )


def _match_by_trie(df: DataFrame, text_col: str, entries: pa.Table) -> DataFrame:
    trie = _build_trie(entries["surface"].to_pylist())
    lexicon_bc = df.sparkSession.sparkContext.broadcast(
        (trie, entries["noun"].combine_chunks())
    )

    @F.arrow_udf(_ANALYSIS_SCHEMA)
    def match_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (edges, entry_by_node), base_forms = lexicon_bc.value
        is_noun = base_forms.is_valid().to_numpy(zero_copy_only=False)
        for texts in batches:
            row_ids, chars = code_points(texts.to_pylist())
            starts, ends, entry_ids = _longest_matches(chars, edges, entry_by_node)
            selected = _select_leftmost_matches(starts, ends)
            row_ids = row_ids[starts[selected]]
            entry_ids = entry_ids[selected]
            noun_mask = is_noun[entry_ids]
            nouns = to_lists(
                base_forms.take(entry_ids[noun_mask]), row_ids[noun_mask], len(texts)
            )
            token_counts = np.bincount(row_ids, minlength=len(texts)).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [nouns, token_counts], ["nouns", "token_count"]
            )

    return _with_analysis_columns(df, match_udf(or_empty(text_col)))


def _build_trie(surfaces: Sequence[str]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's edges and the index of the surface form ending at each node (-1 if none).

    The root is node 0. Edge i leads to node i + 1 and is keyed by its parent node and code point.
    """
    node_by_edge: dict[int, int] = {}
    terminal_nodes = []
    for surface in surfaces:
        node = 0
        for ch in surface:
            node = node_by_edge.setdefault(
                node << CODE_POINT_BITS | ord(ch), len(node_by_edge) + 1
            )
        terminal_nodes.append(node)
    entry_by_node = np.full(len(node_by_edge) + 1, -1)
    entry_by_node[terminal_nodes] = np.arange(len(surfaces))
    return pd.Index(list(node_by_edge), dtype=np.int64), entry_by_node


def _longest_matches(
    chars: np.ndarray, edges: pd.Index, entry_by_node: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and lexicon index of the longest match at each position that has one.

    Trie traversal is vectorised over all start positions, advancing one character per iteration.
    """
    lengths, entry_ids = np.zeros((2, len(chars)), np.int64)
    active = np.arange(len(chars))
    nodes = np.zeros(len(chars), np.int64)
    depth = 0
    while len(active):
        nodes = edges.get_indexer(nodes << CODE_POINT_BITS | chars[active + depth]) + 1
        matched = np.flatnonzero(nodes)
        active = active[matched]
        nodes = nodes[matched]
        depth = depth + 1
        terminal = np.flatnonzero(entry_by_node[nodes] >= 0)
        lengths[active[terminal]] = depth
        entry_ids[active[terminal]] = entry_by_node[nodes[terminal]]
    starts = np.flatnonzero(lengths)
    return starts, starts + lengths[starts], entry_ids[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan.

    Matches that overlap no earlier match are always selected, so scanning starts from all at once.
    """
    next_match = np.searchsorted(starts, ends)
    max_previous_end = np.maximum.accumulate(np.r_[0, ends])[:-1]
    selected = np.r_[starts >= max_previous_end, True]
    frontier = np.flatnonzero(selected[:-1])
    while len(frontier):
        frontier = next_match[frontier]
        frontier = frontier[~selected[frontier]]
        selected[frontier] = True
    return selected[:-1]


def _match_by_join(
    df: DataFrame, text_col: str, entries: DataFrame, key: str
) -> DataFrame:
    """Join all candidate substrings to the lexicon, then select the leftmost-longest matches."""
    max_length = entries.agg(F.max(F.length("surface"))).first()[0]
    lookaheads = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{1,{max_length}}}+))."), 1
    )
    candidates = (
        df.select(key, F.posexplode(lookaheads).alias("start", "ahead"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("ahead"))))
        .select(key, "start", "length", F.left("ahead", "length").alias("surface"))
    )
    match_struct = F.struct(
        "start", (-F.col("length")).alias("longest_first"), "length", "noun"
    )
    matches = (
        salted_join(candidates, entries, ["surface"], [key, "start"])
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(match_struct)).alias("matches"))
    )

    def make_state(next_start: Column, tokens: Column) -> Column:
        return F.struct(next_start.alias("resume"), tokens.alias("tokens"))

    def merge_match(acc: Column, match: Column) -> Column:
        tokens = F.array_append(acc["tokens"], match["noun"])
        next_state = make_state(match["start"] + match["length"], tokens)
        return F.when(match["start"] >= acc["resume"], next_state).otherwise(acc)

    empty_array = F.array().cast("array<string>")
    selected = F.aggregate("matches", make_state(F.lit(0), empty_array), merge_match)[
        "tokens"
    ]
    tokens = F.coalesce("_tokens", empty_array)
    return df.join(matches.select(key, selected.alias("_tokens")), key, "left").select(
        *df.columns,
        F.array_compact(tokens).alias("nouns"),
        F.size(tokens).alias("token_count"),
    )
