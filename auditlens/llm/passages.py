"""Removing passages of words that stand in more than one place.

A passage is a window of consecutive words. Hashing every window of a corpus
is not needed to find the repeated ones: anchors, shorter runs of words, are
hashed only where the word position modulo a period lies in a difference cover.
Such a cover meets every pair of positions at some common shift, so two equal
windows always share an aligned anchor. Anchors found once are dropped; the
others extend to the windows around them, which are then compared themselves.

Each task sends a hash at most once per slice of text, so a passage that most
documents share gives a few rows per task and not one per place. The text moves
to meet its anchors once, compressed, and the same shuffle serves the final removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.hashing import CHECK_BASE, WORD_BASE, RunHashes, TextSlice, local_positions, text_slices
from auditlens.llm.rows import ROW_ID, ROW_TEXT, attach, identified, packed, stored, unpacked

# Smallest difference covers: their differences give every remainder once.
DIFFERENCE_COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def cover_period(window: int) -> int:
    """The longest period whose anchors are still at least two fifths of a window long."""
    return max((p for p in DIFFERENCE_COVERS if window - p + 1 >= 0.4 * window), default=1)


def _word_runs(part: TextSlice, base: int) -> tuple[RunHashes, np.ndarray]:
    starts, ends, edges = part.words()
    return RunHashes(part.byte_hashes().of(starts, ends), base), edges


def row_keys(batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches([batch]).select([ROW_ID, ROW_TEXT])


def sightings(rows: pa.Table, first: int, owner: np.ndarray, position: np.ndarray, keys: list[np.ndarray]) -> pa.Table:
    """One row per place, with its key only if the slice has not shown that key before.

    ``place`` packs the text hash, the position and whether the slice repeats
    the key. Places without a key are known to be repeated.
    """
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in keys:
        ordered = k[order]
        same &= ordered[1:] == ordered[:-1]
    seen, sure = np.zeros(len(order), bool), np.zeros(len(order), bool)
    seen[order[1:]] = same
    sure[order[:-1]] = same
    place = (np.asarray(rows[ROW_TEXT]).astype(np.int64) << 32)[owner + first] | position << 1 | (sure | seen)
    columns = {ROW_ID: rows[ROW_ID].take(pa.array(owner + first)), "place": pa.array(place)}
    for i, k in enumerate(keys):
        columns[f"key{i}"] = pa.array(k.view(np.int64), mask=seen)
    return pa.table(columns)


def repeated_places(sightings: DataFrame, keys: list[str]) -> DataFrame:
    """The places (row key, position) whose key was seen elsewhere too.

    Places without a key are dealt out evenly.
    """
    known = F.col(keys[0]).isNull()
    group = Window.partitionBy(*keys, F.when(known, F.xxhash64(ROW_ID, "place")))
    sure = F.max(F.col("place").bitwiseAND(F.lit(1))).over(group) == 1
    found = sightings.withColumn("found", sure | (F.count(F.lit(1)).over(group) > 1)).filter("found")
    return found.select(
        ROW_ID, F.shiftright("place", 32).cast("int").alias(ROW_TEXT),
        F.shiftright(F.col("place").bitwiseAND(F.lit(2**32 - 1)), 1).cast("int").alias("position"))


def positions_by_row(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy(ROW_ID, ROW_TEXT).agg(F.collect_set("position").alias(name))


def place_schema(docs: DataFrame, keys: int) -> str:
    kind = dict(docs.dtypes)[ROW_ID]
    return f"{ROW_ID} {kind}, place bigint" + "".join(
        f", key{i} bigint" for i in range(keys))


def flat_lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for every element of an integer list column; nulls have none."""
    lists = batch.column(column)
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), np.asarray(lists.flatten()).astype(np.int64)


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35
) -> DataFrame:
    """``docs`` without the words that a window standing in more than one place covers.

    Words are divided by ASCII white space and compare exactly. Windows are
    judged on the texts as given, all places of a repeated window go, the first
    included, and places within one text count. The text column holds the kept
    words joined by one space where something was removed and the unchanged
    text elsewhere; ``n_words`` and ``n_removed`` are added, replacing columns
    of these names. Null texts stay null. Rows that repeat an id and its text
    are places of their own, and so lose what they share.
    """
    period = cover_period(window)
    cover = np.isin(np.arange(period), DIFFERENCE_COVERS.get(period, (0,)))
    anchor = window - period + 1
    docs = identified(docs.drop("n_words", "n_removed"), id_column, text_column)
    columns = [c for c in docs.columns if c not in (ROW_ID, ROW_TEXT)]
    moved = docs.withColumn(text_column, packed(text_column))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = row_keys(batch)
            for part in text_slices(batch.column("text")):
                runs, edges = _word_runs(part, WORD_BASE)
                owner, position = local_positions(edges)
                use = np.flatnonzero(cover[position % period] & (position + anchor <= np.diff(edges)[owner]))
                found = sightings(rows, part.first, owner[use], position[use], [runs.of(use, use + anchor)])
                yield from found.to_batches()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, (row, at) = row_keys(batch), flat_lists(batch, "__anchors")
            for part in text_slices(unpacked(batch.column(text_column))):
                near = slice(*np.searchsorted(row, [part.first, part.first + len(part.edges) - 1]))
                if near.start == near.stop:
                    continue
                runs, edges = _word_runs(part, WORD_BASE)
                start = edges[row[near] - part.first] + at[near]
                low = np.maximum(start - period + 1, edges[row[near] - part.first])
                open_ = np.zeros(edges[-1] + 2, np.int32)
                np.add.at(open_, low, 1)
                np.add.at(open_, start + 1, -1)
                owner, position = local_positions(edges)
                use = np.flatnonzero((np.cumsum(open_)[:edges[-1]] > 0) & (position + window <= np.diff(edges)[owner]))
                again = RunHashes(part.byte_hashes().of(*part.words()[:2]), CHECK_BASE)
                keys = [runs.of(use, use + window), again.of(use, use + window) >> np.uint64(40)]
                yield from sightings(rows, part.first, owner[use], position[use], keys).to_batches()

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at = flat_lists(batch, "__windows")
            texts, total, removed = [], [], []
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for i, text in enumerate(unpacked(batch.column(text_column))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                starts = at[bounds[i]:bounds[i + 1]]
                if len(starts):
                    steps = np.zeros(len(words) + 1, np.int32)
                    steps[starts] += 1
                    steps[starts + window] -= 1
                    keep = np.cumsum(steps[:-1]) == 0
                    words = [w for w, k in zip(words, keep) if k]
                    texts.append(b" ".join(words).decode())
                else:
                    texts.append(text.as_py())
                removed.append(total[-1] - len(words))
            out = {name: batch.column(name) for name in columns}
            out[text_column] = pa.array(texts, pa.string())
            out |= {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(out)

    texts = docs.select(ROW_ID, ROW_TEXT, F.col(text_column).alias("text"))
    shared = stored(positions_by_row(repeated_places(texts.mapInArrow(anchors, place_schema(docs, 1)), ["key0"]), "__anchors"))
    near = attach(moved, shared).mapInArrow(windows, place_schema(docs, 2))
    repeated = positions_by_row(repeated_places(near, ["key0", "key1"]), "__windows")
    schema = docs.select(*columns).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    return attach(moved, repeated).mapInArrow(without, schema.schema)
