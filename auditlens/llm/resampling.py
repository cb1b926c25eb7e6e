"""Drawing the documents that look most like a target corpus.

Words and short runs of words are hashed into buckets. A bucket gains what its
share of the target corpus exceeds its share of the documents by, on a log
scale, and a document weighs the mean gain of its features. Adding a draw from
a Gumbel distribution and taking the highest sums samples documents without
replacement in proportion to their weights.

The texts are read twice: once to count the buckets, once to look every feature
up in the array of gains. What follows works on a stored table of scores: jobs
that count rows on either side of a few thresholds close in on the lowest score
drawn, then on the last document drawn among those with that score, and only
the drawn rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

# Bytes of text whose features are found together.
CHUNK_BYTES = 1 << 20
# Features longer than this are hashed one by one.
SHORT_BYTES = 48
# Halvings of the searched range that one counting job settles.
HALVINGS = 4
LAST_ID = 2**63 - 1
# Bytes of words, upper case turned into lower case: digits, letters and everything beyond ASCII. The rest is blank.
_WORD_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)], np.uint8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every run [start, end) of ``data``, all runs advancing byte by byte together."""
    lengths = np.minimum(ends - starts, SHORT_BYTES + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")[::-1]
    first, sums = starts[order], np.full(len(starts), 0xFFFFFFFF, np.uint32)
    longer = len(starts) - np.cumsum(np.bincount(lengths, minlength=SHORT_BYTES + 2))
    for i in range(SHORT_BYTES):
        n = longer[i]  # runs with a byte at i stand first
        if not n:
            break
        state = sums[:n]
        sums[:n] = _CRC[(state ^ data[first[:n] + i]) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
    out = np.empty(len(starts), np.uint32)
    out[order] = ~sums
    for i in order[:longer[SHORT_BYTES]]:
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    return out


def features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(row, CRC-32, number of words) of the runs of 1 to ``longest`` words of every text, some at a time."""
    line_end, nothing = (pa.scalar(s, pa.large_string()) for s in ("\n", ""))
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), line_end, nothing)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[:edges[-1]]
    fresh = start = edges[0]
    while fresh < edges[-1]:
        end = fresh
        blank = np.zeros(0, np.int64)
        while end < edges[-1] and not len(blank):  # a chunk ends with a word
            end = min(end + CHUNK_BYTES, edges[-1])
            blank = np.flatnonzero(_WORD_BYTES[data[max(fresh, end - CHUNK_BYTES):end]] == 32)
        end = max(fresh, end - CHUNK_BYTES) + blank[-1] + 1
        plain = _WORD_BYTES[data[start:end]]
        solid = np.append(plain != 32, False)
        closes = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1  # the blank after every word
        keep = solid[:-1].copy()
        keep[closes] = True
        words = plain[keep]  # each followed by one space
        ends = np.flatnonzero(words == 32)
        starts = np.append(0, ends[:-1] + 1)[:len(ends)]
        row = np.searchsorted(edges, start + closes, "right") - 1
        new = np.searchsorted(closes, fresh - start, "right")
        for n in range(1, longest + 1):
            at = np.arange(max(0, new - n + 1), len(ends) - n + 1)
            at = at[row[at] == row[at + n - 1]]
            yield row[at], crc32_of_runs(words, starts[at], ends[at + n - 1]), n
        carried = min(longest - 1, len(closes))
        fresh = end
        start = end if not carried else start + _start_of(solid, closes, carried)


def _start_of(solid: np.ndarray, closes: np.ndarray, carried: int) -> int:
    """Where the last ``carried`` words begin."""
    before = closes[-carried - 1] if len(closes) > carried else 0
    return before + int(np.argmax(solid[before:]))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of a single text column fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, sums, _ in features(batch.column(0), longest):
                total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in found:
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's log share of the target exceeds that of the documents, rounded down."""
    rest, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * rest / ((s + 1.0) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            words, number, total = (np.zeros(rows, np.int64) for _ in range(3))
            for row, sums, n in features(batch.column("text"), longest):
                found = np.bincount(row, minlength=rows)
                number += found
                words += found if n == 1 else 0
                total += np.bincount(row, gains[sums % len(gains)], rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, (words, number, total // np.maximum(number, 1)))],
                names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "id bigint, n_words bigint, n_features bigint, weight bigint")


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """The smallest whole number that at least ``n`` values of ``column`` do not exceed.

    Each job counts the values up to the ends of 2**HALVINGS equal parts of the
    range that is left. ``n`` is at least 1 and at most the number of values.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        parts = 2**HALVINGS
        ends = sorted({low + (high - low) * i // parts for i in range(parts)})
        counts = rows.agg(*[F.count_if(F.col(column) <= F.lit(end)) for end in ends]).first()
        enough = [end for end, count in zip(ends, counts) if count >= n]
        short = [end for end, count in zip(ends, counts) if count < n]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 on by ``order``, sorted in ranges of which none is gathered in one task."""
    # The id of a sorted row holds the number of its range and its place there.
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(sorted_rows.withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    before, offsets = 0, []
    for number, size in sorted(map(tuple, placed.groupBy(part).count().collect())):
        offsets.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(offsets, "__part bigint, __before bigint")
    rank = F.col("__before") + F.col("__place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return placed.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn("rank", rank).drop(
        "__part", "__before", "__place")


def resample(docs: DataFrame, target: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text",
             buckets: int = 10_000, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(id column, ``n_features``, ``weight``, ``score``, ``rank``) for every row of ``docs``.

    ``rank`` counts the drawn documents from the highest score on and is null
    for all others. Of the documents with at least ``least_words`` words
    ``percent`` in a hundred are drawn, rounded down; equal scores go by id.
    ``target`` has a ``text_column`` too. Ids are whole numbers. Null and empty
    texts have no features and weigh 0. Rows without an id share one random
    draw and come after equal scores; rows that repeat an id are documents of
    their own, and where only some of them fit, any of them are drawn. Other
    columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), buckets, longest),
                         bucket_counts(target.select(text_column), buckets, longest))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    scored = materialize(_weighed(rows, gains, longest).select(
        "id", "n_words", "n_features", "weight", (F.col("weight") + luck).alias("score"),
        F.coalesce("id", F.lit(LAST_ID)).alias("by_id")).withColumn("below", -F.col("score")))

    fit = scored.filter(F.col("n_words") >= least_words)
    wanted = fit.count() * percent // 100
    inside = F.lit(False)
    if wanted:
        below = nth_smallest(fit, "below", wanted)
        tied = fit.filter(F.col("below") == below)
        last = nth_smallest(tied, "by_id", wanted - fit.filter(F.col("below") < below).count())
        inside = (F.col("n_words") >= least_words) & (
            (F.col("below") < below) | ((F.col("below") == below) & (F.col("by_id") <= last)))
    first = ranked(scored.filter(inside), "below", "by_id")
    out = first.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(
        scored.filter(~inside), allowMissingColumns=True)
    return out.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
