"""Detect benchmark contamination using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for the suffixes of every benchmark item. Consecutive occurrences are merged
into maximal exact matches. The search does not shuffle the documents.

A suffix is skipped if the shard does not contain its first four words, so the cost per shard is
nearly independent of benchmark size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnull,
    length,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tunemart.llm.arrays import (
    to_list_array,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tunemart.llm.documents import (
    DOC_KEY,
    as_bytes,
    key_columns,
    to_keyed_bytes,
    map_slices,
    original_id,
    pack_row,
    store,
    text_bytes,
    append_columns,
)
from tunemart.llm.suffix_arrays import END_SYMBOL, search, build_suffix_array
from tunemart.llm.words import WORD_NORMALIZATION_TABLE, TokenizedTexts
from tunemart.operators.joins import anti_join, lookup, union_all

# Approximate benchmark block size. Blocks are broadcast one at a time, with one corpus scan each.
BLOCK_BYTES = 2**24

_SHARD_BYTES = 2**21
_OCCURRENCE_BATCH_SIZE = 2**20
_PREFIX_WORDS = 4

# Sentinel between benchmark items; never equal to a shard symbol.
_ITEM_SEPARATOR = -1


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``n_hit`` (words in any match) for every row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A match is a maximal run of at least ``min_words`` words, or an
    entire shorter item. Matches are sorted by their fields: ``start`` and ``length`` (in document
    words), ``item_id`` and ``item_start``.

    Null or empty text on either side has no words and matches nothing. Benchmark items are
    deduplicated, items with a null id still match, and document rows are evaluated independently.
    """
    matches_df = _search_all_blocks(docs_df, benchmark, min_words, block_bytes)
    matches_df = matches_df.select(
        original_id().alias("doc_id"), "n_words", sort_array("matches").alias("matches")
    )
    return matches_df.withColumn("n_hit", _count_covered_words(col("matches")))


def get_longest_matches(matches_df: DataFrame) -> DataFrame:
    """Return each item's longest match from :func:`find_benchmark_matches`, earliest on ties."""
    exploded_df = matches_df.select("doc_id", inline("matches"))
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "start", "item_start")
    best = min_by(struct("length", "item_start", "doc_id", "start"), sort_key)
    return (
        exploded_df.groupBy("item_id")
        .agg(best.alias("best"))
        .select("item_id", "best.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which :func:`find_benchmark_matches` finds a match, preserving all columns."""
    matches_df = _search_all_blocks(docs_df, benchmark, min_words, block_bytes)
    contaminated_df = store(
        matches_df.where(F.size("matches") > 0).select(*DOC_KEY).distinct()
    )
    packed_df = docs_df.select(*key_columns(), pack_row(docs_df))
    return anti_join(packed_df, contaminated_df, DOC_KEY).select("row.*")


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as one symbol array, with the suffixes that could start a match.

    The suffixes are sorted by ``openings``, which holds their prefix hashes.
    """

    vocabulary: pa.Array
    symbols: np.ndarray
    item_ids: pa.Array
    item_starts: np.ndarray
    suffixes: np.ndarray
    needed_lengths: np.ndarray
    openings: np.ndarray
    opening_sizes: list[int]


def _search_all_blocks(
    docs_df: DataFrame, benchmark: DataFrame, min_words: int, block_bytes: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_words`` and the combined ``matches`` from all benchmark blocks."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = f"struct<start: bigint, length: bigint, item_id: {item_type}, item_start: bigint>"
    schema = f"id bigint, variant bigint, n_words bigint, matches array<{match_type}>"

    def search_block(block: Broadcast) -> DataFrame:
        try:
            search_shard = partial(_search_shard, block)
            return store(
                map_slices(to_keyed_bytes(docs_df), search_shard, schema, _SHARD_BYTES)
            )
        finally:
            block.destroy()

    matches_df, *other_dfs = map(
        search_block, _broadcast_blocks(benchmark, min_words, block_bytes)
    )
    if not other_dfs:
        return matches_df
    extra_df = union_all(other_dfs).select(*DOC_KEY, explode("matches").alias("match"))
    matches_df = lookup(
        matches_df,
        extra_df.groupBy(*DOC_KEY).agg(collect_set("match").alias("more")),
        DOC_KEY,
    )
    return matches_df.withColumn(
        "matches", concat("matches", coalesce("more", array()))
    )


def _broadcast_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> Iterator[Broadcast]:
    items_df = (
        benchmark.select("item_id", text_bytes()).where(length("data") > 0).distinct()
    )
    total_bytes = items_df.agg(F.sum(length("data"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "data"), lit(n_blocks)) == block_id
        )
        # Use a plain tuple so executors can unpickle it without this package installed.
        encoded = tuple(_encode(block_df.toArrow(), min_words))
        yield benchmark.sparkSession.sparkContext.broadcast(encoded)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        text.translate(WORD_NORMALIZATION_TABLE) for text in as_bytes(texts)
    )


def _encode(items: pa.Table, min_words: int) -> _BenchmarkBlock:
    words = _tokenize(items["data"])
    encoded = words.to_arrow().dictionary_encode()
    lengths = words.counts
    symbols = np.insert(
        encoded.indices.to_numpy() + 1, lengths_to_offsets(lengths), _ITEM_SEPARATOR
    )
    starts = lengths_to_offsets(lengths + 1)[:-1] + 1
    min_lengths = np.minimum(lengths, min_words)
    n_suffixes = np.where(lengths > 0, lengths - min_lengths + 1, 0)
    ids = items["item_id"].combine_chunks()
    suffixes = concat_ranges(starts, n_suffixes)
    min_lengths = min_lengths.repeat(n_suffixes)
    prefix_sizes = np.minimum(min_lengths, _PREFIX_WORDS)
    prefix_hashes = np.zeros(len(suffixes), np.uint32)
    for size in (distinct_sizes := np.unique(prefix_sizes).tolist()):
        prefix_hashes[prefix_sizes == size] = _hash_prefixes(symbols, size)[
            suffixes[prefix_sizes == size]
        ]
    order = np.argsort(prefix_hashes)
    sorted_fields = (
        suffixes[order].astype(np.int32),
        min_lengths[order].astype(np.int32),
        prefix_hashes[order],
    )
    return _BenchmarkBlock(
        encoded.dictionary, symbols, ids, starts, *sorted_fields, distinct_sizes
    )


def _hash_prefixes(symbols: np.ndarray, size: int) -> np.ndarray:
    return hash_windows(symbols.astype(np.uint64), size).astype(np.uint32)


def _prune_block(symbols: np.ndarray, block: _BenchmarkBlock) -> _BenchmarkBlock:
    """Keep suffixes whose prefix hash occurs in the shard; collisions may add false positives."""
    shard_hashes = [_hash_prefixes(symbols, size) for size in block.opening_sizes]
    shard_hashes = np.sort(np.concatenate([np.empty(0, np.uint32), *shard_hashes]))
    shard_hashes = shard_hashes[mark_run_starts(shard_hashes)]
    low, high = (
        np.searchsorted(block.openings, shard_hashes, side)
        for side in ("left", "right")
    )
    candidates = concat_ranges(low, high - low)
    return block._replace(
        suffixes=block.suffixes[candidates],
        needed_lengths=block.needed_lengths[candidates],
    )


def _search_shard(shared_block: Broadcast, shard: pa.RecordBatch) -> pa.RecordBatch:
    block = _BenchmarkBlock(*shared_block.value)
    # A match cannot span a word outside the benchmark vocabulary, so encode such words as
    # END_SYMBOL. This keeps common prefixes short and suffix sorting fast.
    words = _tokenize(shard["data"])
    word_ids = (
        pc.add(pc.index_in(words.to_arrow(), block.vocabulary), 1)
        .fill_null(END_SYMBOL)
        .to_numpy()
    )
    symbols = np.insert(word_ids, np.cumsum(words.counts), END_SYMBOL)
    doc_starts = lengths_to_offsets(words.counts + 1)

    shard_positions, block_positions, match_lengths = _find_maximal_matches(
        symbols, _prune_block(symbols, block)
    )
    doc_indices = np.searchsorted(doc_starts, shard_positions, "right") - 1
    item_indices = np.searchsorted(block.item_starts, block_positions, "right") - 1
    fields = {
        "start": shard_positions - doc_starts[doc_indices],
        "length": match_lengths,
        "item_id": block.item_ids.take(item_indices),
        "item_start": block_positions - block.item_starts[item_indices],
    }
    matches = pa.record_batch(fields).take(np.argsort(doc_indices)).to_struct_array()
    matches = to_list_array(matches, np.bincount(doc_indices, minlength=len(shard)))
    return append_columns(shard.select(DOC_KEY), n_words=words.counts, matches=matches)


def _find_maximal_matches(
    symbols: np.ndarray, block: _BenchmarkBlock
) -> tuple[np.ndarray, ...]:
    """Return each maximal match's start position in the shard and in the block, and its length.

    Only occurrences at the start or end of a match are kept. Sorting by diagonal (shard position
    minus block position) pairs each start with its end.
    """
    suffix_array = build_suffix_array(symbols)
    low, high = search(
        symbols, suffix_array, block.symbols, block.suffixes, block.needed_lengths
    )
    counts = high - low
    split_points = np.flatnonzero(
        mark_run_starts(np.cumsum(counts) // _OCCURRENCE_BATCH_SIZE)
    )[1:]
    match_starts, match_ends = [], []
    for chunk in np.split(np.arange(len(counts)), split_points):
        shard_positions = suffix_array[concat_ranges(low[chunk], counts[chunk])]
        starts = np.stack(
            [shard_positions, block.suffixes[chunk].repeat(counts[chunk])]
        )
        ends = starts + block.needed_lengths[chunk].repeat(counts[chunk])
        match_starts.append(
            starts[:, symbols[starts[0] - 1] != block.symbols[starts[1] - 1]]
        )
        match_ends.append(ends[:, symbols[ends[0]] != block.symbols[ends[1]]])
    starts, ends = (
        positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]
        for positions in (np.hstack(match_starts), np.hstack(match_ends))
    )
    return starts[0], starts[1], ends[0] - starts[0]


def _count_covered_words(sorted_matches: Column) -> Column:
    def make_state(count: Column, max_end: Column) -> Column:
        return struct(
            count.cast("bigint").alias("count"), max_end.cast("bigint").alias("reach")
        )

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["count"] + max_end - greatest(acc["reach"], match["start"]), max_end
        )

    return aggregate(sorted_matches, make_state(lit(0), lit(0)), add_match)["count"]
