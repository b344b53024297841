"""Pack documents into fixed-length sequences, shortest pack first (Krell et al., 2021).

The plan is computed from the length histogram, so its size depends on the sequence length rather
than the corpus size. Pieces are ranked by length, and rank alone determines sequence and offset.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from holdfast.llm.batches import column, map_rows, text_or_empty
from holdfast.llm.lookups import bucket_index, long_array_literal
from holdfast.llm.terms import sizes_to_offsets, positions_within_groups
from holdfast.llm.tokens import TextTokenizer
from holdfast.operators.ordered import with_global_row_number
from holdfast.sources.folder import get_table_path
from holdfast.sources.scratch import materialize


class PackingPattern(NamedTuple):
    """Layout shared by `packs` sequences of `used` tokens: ordered (length, piece count) runs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def with_more(self, length: int, num_pieces: int, num_packs: int) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + num_pieces
        return PackingPattern(
            self.used + length * num_pieces, tuple(runs.items()), num_packs
        )


class SlotRange(NamedTuple):
    """Assigns pieces from `first_rank` onward to consecutive sequences, `per_pack` to each."""

    first_rank: int
    per_pack: int
    first_sequence: int
    offset: int


def pack_shortest_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the emptiest packs, opening new packs as needed."""
    patterns: list[PackingPattern] = []
    empty_pattern = PackingPattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.with_more(length, 1, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            remaining -= assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        if full_packs:
            heapq.heappush(
                patterns,
                empty_pattern.with_more(length, capacity // length, full_packs),
            )
        if remainder:
            heapq.heappush(patterns, empty_pattern.with_more(length, remainder, 1))
    return sorted(patterns, reverse=True)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append `end_id`, and split every `capacity` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens and ids; `with_ids=False` omits ids to save
    space. A null or empty text produces only `end_id`. Duplicate rows and rows with a null id are
    treated like any other document. Other columns are ignored.
    """
    fields = "start: long, length: long, ids_crc32: long, doc_tokens: long"
    output_schema = f"pieces array<struct<{fields}{', ids: array<int>' * with_ids}>>"
    kernel = partial(_encode_and_split, tokenizer, capacity, end_id, with_ids)
    split_docs = map_rows(docs, kernel, [text_or_empty()], output_schema, ["doc_id"])
    return split_docs.select("doc_id", inline("pieces"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns on (doc_id, start, length) rows.

    Both are zero-based with no gaps. Pieces of equal length are ordered by doc_id and start. Raises
    ValueError if a length is null or outside [1, `capacity`]. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_struct = struct([column(name) for name in pieces.columns]).alias("piece")
    staged = materialize(
        pieces.select(piece_struct, monotonically_increasing_id().alias("row_id"))
    )
    length = col("piece.length")
    histogram = dict(
        staged.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    slot_ranges = list(_iter_slot_ranges(pack_shortest_first(histogram, capacity)))

    ranked = with_global_row_number(
        staged, [length, "piece.doc_id", "piece.start", "row_id"], "rank"
    )
    range_index = (
        bucket_index([slot_range.first_rank for slot_range in slot_ranges], col("rank"))
        - 1
    )
    first_rank, per_pack, first_sequence, offset = (
        get(
            long_array_literal(getattr(slot_range, name) for slot_range in slot_ranges),
            "slots_no",
        )
        for name in SlotRange._fields
    )
    position = col("rank") - first_rank
    return ranked.withColumn("slots_no", range_index).select(
        "piece.*",
        (first_sequence + call_function("div", position, per_pack)).alias(
            "sequence_id"
        ),
        (offset + position % per_pack * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build padded (sequence_id, ids, lengths) rows from packed pieces that include their ids.

    `lengths` gives the document boundaries within each sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = flatten("pieces.ids")
    padded_ids = concat(ids, array_repeat(lit(pad_id), capacity - size(ids)))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def write_sequences(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    output_dir: str,
    capacity: int,
    end_id: int,
    pad_id: int,
) -> None:
    """Write two new tables: the padded `sequences`, and `pieces` with each piece's location."""
    packed = pack(split_into_pieces(docs, tokenizer, capacity, end_id), capacity)
    assemble_sequences(packed, capacity, pad_id).write.parquet(
        get_table_path(output_dir, "sequences")
    )
    packed.drop("ids").write.parquet(get_table_path(output_dir, "pieces"))


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[SlotRange]:
    """Yield the patterns' slot ranges for pieces ranked from 1 by ascending length."""
    runs_by_length = defaultdict(list)
    sequence_id = 0
    rank = 1
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            runs_by_length[length].append(
                (pattern.packs, num_pieces, sequence_id, offset)
            )
            offset += length * num_pieces
        sequence_id += pattern.packs
    for length in sorted(runs_by_length):
        for num_packs, num_pieces, first_sequence, offset in runs_by_length[length]:
            yield SlotRange(rank, num_pieces, first_sequence, offset)
            rank += num_packs * num_pieces


def _encode_and_split(
    tokenizer: TextTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool,
    texts: pa.Array,
) -> list:
    encoded = tokenizer.encode(texts.cast(pa.large_binary()).to_pylist())
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<i4")
    piece_counts = encoded.sizes // capacity + 1
    start = capacity * positions_within_groups(piece_counts)
    doc_tokens = np.repeat(encoded.sizes + 1, piece_counts)
    length = np.minimum(doc_tokens - start, capacity)
    offsets = sizes_to_offsets(length)
    checksums = np.array(
        [zlib.crc32(piece_ids) for piece_ids in np.split(ids, offsets[1:-1])]
    )
    fields = {
        "start": start,
        "length": length,
        "ids_crc32": checksums,
        "doc_tokens": doc_tokens,
    }
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        pa.ListArray.from_arrays(
            sizes_to_offsets(piece_counts).astype(np.int32), pieces
        )
    ]
