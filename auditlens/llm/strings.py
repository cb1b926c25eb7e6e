"""Removing byte strings that stand in more than one place.

A suffix array over every byte would take several times the corpus, so only
some suffixes are named. Each string belongs to an anchor: the run of half its
length with the smallest hash in it, which is the same run wherever the string
stands. Neighbouring strings mostly share their anchor and make up one stretch
of text. Stretches whose anchor stands nowhere else drop out, and equal
stretches are repeated as a whole. Only where stretches around equal anchors
differ are their single strings named and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.hashing import CHECK_BASE, TextSlice, text_slices
from auditlens.llm.passages import flat_lists, place_schema, positions_by_row, repeated_places, row_keys, sightings
from auditlens.llm.rows import ROW_ID, ROW_TEXT, attach, identified, packed, stored, unpacked

def _stretches(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(first start, number of starts, [anchor's hash, stretch's hash]) for all strings of ``length`` in a slice.

    A stretch holds the strings that start side by side and share their anchor,
    the leftmost run with the smallest hash.
    """
    anchor = length // 2
    runs, size = part.byte_hashes(), int(part.edges[-1])
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, [none.view(np.uint64)] * 2
    at = np.arange(size - anchor + 1)
    lowest = runs.of(at, at + anchor) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    reach, window = 1, length - anchor + 1
    while 2 * reach <= window:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < window:
        lowest = np.minimum(lowest[:reach - window], lowest[window - reach:])
    room = np.repeat(part.edges[1:], np.diff(part.edges))[:len(lowest)] - np.arange(len(lowest))
    starts = np.flatnonzero(room >= length)
    anchors = (lowest[starts] & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1) != 0)
    counts = np.diff(first, append=len(starts))
    starts, anchors = starts[first], anchors[first]
    return starts, counts, [runs.of(anchors, anchors + anchor), runs.of(starts, starts + counts + length - 1)]


def _joined(places: pa.Table, starts: np.ndarray, counts: np.ndarray) -> pa.Table:
    """``places`` with their number of ``starts``; known repeats that follow each other become one row."""
    known = np.asarray(places["key0"].is_null())
    more = np.zeros(len(known), bool)
    more[1:] = known[1:] & known[:-1] & (starts[1:] == starts[:-1] + counts[:-1])
    first = np.flatnonzero(~more)
    return places.take(pa.array(first)).append_column("starts", pa.array(np.add.reduceat(counts, first)))


def _unfolded(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, number of starts) of packed runs."""
    return runs & (2**32 - 1), runs >> 32


def drop_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200
) -> DataFrame:
    """(id column, ``n_bytes``, ``removed``, ``kept``) per row of ``docs``.

    A byte is removed if a string of ``length`` bytes that starts anywhere else
    too covers it. Strings are judged on the UTF-8 texts as given, never cross
    texts and may overlap. ``removed`` lists the maximal removed runs as start
    and end offsets, ``kept`` holds the remaining bytes, which need not be whole
    characters. Null texts are empty. Rows that repeat an id and its text are
    places of their own. ``length`` is at least 2.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    docs = identified(docs.select(id_column, text_column), id_column, text_column)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(text_column)):
                starts, counts, names = _stretches(part, length)
                if not len(starts):
                    continue
                owner = np.searchsorted(part.edges, starts, "right") - 1
                places = sightings(row_keys(batch), part.first, owner, starts - part.edges[owner], names)
                yield from _joined(places, starts, counts).to_batches()

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, runs = flat_lists(batch, "__unsure")
            for part in text_slices(unpacked(batch.column(text_column))):
                near = slice(*np.searchsorted(row, [part.first, part.first + len(part.edges) - 1]))
                if near.start == near.stop:
                    continue
                at, counts = _unfolded(runs[near])
                owner = np.repeat(row[near] - part.first, counts)
                position = np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                use = part.edges[owner] + position
                names = [part.byte_hashes().of(use, use + length),
                         part.byte_hashes(CHECK_BASE).of(use, use + length) >> np.uint64(40)]
                yield from sightings(row_keys(batch), part.first, owner, position, names).to_batches()

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            (row, whole), (single_row, at) = flat_lists(batch, "__whole"), flat_lists(batch, "__single")
            first, counts = _unfolded(whole)
            row, first = np.concatenate([row, single_row]), np.concatenate([first, at])
            last = first + np.concatenate([counts, np.ones(len(at), np.int64)]) - 1
            order = np.argsort(row, kind="stable")
            first, last = first[order], last[order]
            bounds = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            sizes, removed, kept = [], [], []
            for i, text in enumerate(unpacked(batch.column(text_column))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int32)
                own = slice(bounds[i], bounds[i + 1])
                np.add.at(steps, first[own], 1)
                np.add.at(steps, last[own] + length, -1)
                gone = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(data[~gone[1:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(sizes, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "removed", "kept"])

    shared = stored(_shared_stretches(docs.mapInArrow(stretches, place_schema(docs, 2) + ", starts bigint")))
    moved = attach(docs.withColumn(text_column, packed(text_column)), shared)
    names = moved.mapInArrow(single, place_schema(docs, 2))
    repeated = positions_by_row(repeated_places(names, ["key0", "key1"]), "__single")
    kind = dict(docs.dtypes)[id_column]
    return attach(moved, repeated).mapInArrow(
        without, f"{id_column} {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def _shared_stretches(places: DataFrame) -> DataFrame:
    """Per row key, the stretches repeated as a ``__whole`` and those whose strings are ``__unsure``.

    Of equal stretches one stands for all when their strings are compared with others.
    """
    spread = F.when(F.col("key0").isNull(), F.xxhash64(ROW_ID, "place"))
    anchor, stretch = Window.partitionBy("key0", "spread"), Window.partitionBy("key0", "spread", "key1")
    differ = F.min("key1").over(anchor) != F.max("key1").over(anchor)
    known = F.max(F.col("place").bitwiseAND(F.lit(1))).over(stretch) == 1
    found = places.withColumn("spread", spread).withColumn("differ", F.coalesce(differ, F.lit(False))).withColumns({
        "whole": known | (F.count(F.lit(1)).over(stretch) > 1),
        "unsure": F.col("differ") & (F.col("place") == F.min("place").over(stretch))}).filter("whole or unsure")
    position = F.shiftright(F.col("place").bitwiseAND(F.lit(2**32 - 1)), 1)
    run = F.shiftleft("starts", 32).bitwiseOR(position)
    return found.groupBy(ROW_ID, F.shiftright("place", 32).cast("int").alias(ROW_TEXT)).agg(
        F.collect_list(F.when(F.col("whole"), run)).alias("__whole"),
        F.collect_list(F.when(F.col("unsure"), run)).alias("__unsure"))
