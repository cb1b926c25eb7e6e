"""Mixing the sources of a corpus to target weights.

The words of a source, document after document in a shuffled order, are packed
into blocks of fixed length. Output shards hold a fixed number of blocks; how
many come from which source is drawn at random for each shard, as from an urn
that holds every source's share, so the shards differ but the shares come out
exactly. The blocks a source gives are numbered through all shards, and a
pseudorandom permutation of its block indexes, new for each pass over the
source, says which block a number stands for. Blocks and documents meet by a
join on source and block index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import materialize

BLOCK_WORDS = 1024
# Blocks in an output shard, and shards that one row of the drawing job fills.
SHARD_BLOCKS, DRAWN_TOGETHER = 512, 16
BLANKS = " \t\n\x0b\x0c\r"


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """The words wanted of each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    What a source can't give is shared by weight among those below their limit.
    """
    out, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}
    left = share * sum(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a permutation of 0 to ``size`` - 1 that ``key`` picks sends each index.

    Four rounds of mixing swap the halves of an index's bits. A result beyond
    ``size`` is mixed again until it falls below.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(row, id, source, size, key), stored: every row of ``docs`` by a number of its own, with its count of words."""
    words = F.length(F.translate(F.regexp_replace(text_column, r"[^\x20\x09-\x0D]+", "x"), BLANKS, ""))
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"), F.xxhash64(id_column, text_column).alias("key")))


def source_targets(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(number, source, source_size, target) per source of ``measured`` rows, in code-point order, null last.

    ``weights`` are given out in turn. The table passes through the driver: one row per source.
    """
    found = rows.groupBy("source").agg(F.sum("size")).collect()
    found = sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in found]
    wanted = target_words(sizes, [weights[i % len(weights)] for i in range(len(found))], share, most)
    return rows.sparkSession.createDataFrame(
        [(i, source, size, target) for i, ((source, size), target) in enumerate(zip(found, wanted))],
        "number int, source string, source_size bigint, target double")


def _pieces(rows: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """(number, block, row, id, start, end, first): the words of a block that each document holds.

    ``start`` and ``end`` count from the block's first word; ``first`` is the
    document's word at ``start``.
    """
    groups = isqrt(rows.count()) + 1
    laid = rows.filter("size > 0").join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).select(
        "number", "row", "id", "size", "key", F.pmod("key", F.lit(groups)).alias("group"))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = laid.groupBy("number", "group").agg(F.sum("size").alias("total")).select(
        "number", "group", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "group").orderBy("key", "id", "row").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("before") + F.col("within")
    laid = laid.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        before, ["number", "group"]).withColumn("begin", begin)
    blocks = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))
    at = F.col("block") * block_words
    return laid.withColumn("block", F.explode(blocks)).select(
        "number", "block", "row", "id", F.greatest(F.col("begin") - at, F.lit(0)).alias("start"),
        F.least(F.col("begin") + F.col("size") - at, F.lit(block_words)).alias("end"),
        F.greatest(at - F.col("begin"), F.lit(0)).alias("first"))


def _slots(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """(shard, slot, number, block, length): the block in every slot of the mix and how many of its words are taken.

    Whole passes over a source take all its blocks. The last pass takes whole
    blocks and part of one more, so that the words add up to the target.
    """
    table = [(r["source_size"], int(r["target"])) for r in sources.orderBy("number").collect()]
    sizes, targets = np.array(table, np.int64).reshape(-1, 2).T
    passes, rest = np.divmod(targets, np.maximum(sizes, 1))
    blocks = -(-sizes // block_words)
    slots = passes * blocks - (-rest // block_words)
    draws = max(1, -(-int(slots.sum()) // (SHARD_BLOCKS * DRAWN_TOGETHER)))

    def chosen(source: int, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        round_, place = np.divmod(slot, blocks[source])
        block, size = np.empty_like(place), int(sizes[source])
        for turn in np.unique(round_).tolist():
            own = round_ == turn
            # The last pass leaves a short last block to the end, where only its own words can be asked for.
            among = int(blocks[source]) if turn < passes[source] else size // block_words
            block[own] = place[own]
            own &= place < among
            block[own] = permuted(place[own], among, (seed * 2_000_003 + source) * 1_009 + turn)
        length = np.minimum(block_words, size - block * block_words)
        last = (round_ == passes[source]) & (place == -(-int(rest[source]) // block_words) - 1)
        length[last] = rest[source] - place[last] * block_words
        return block, length

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                random = np.random.default_rng([seed, number])
                # Exact shares of all draws, in whole slots.
                low, high = (np.array([int(n) * i // draws for n in slots]) for i in (number, number + 1))
                left, shards = high - low, []
                for shard in range(DRAWN_TOGETHER):
                    size = int(left.sum()) // (DRAWN_TOGETHER - shard)
                    counts = random.multivariate_hypergeometric(left, size)
                    source = random.permutation(np.repeat(np.arange(len(counts)), counts))
                    shards.append((np.full(size, number * DRAWN_TOGETHER + shard), np.arange(size), source))
                    left = left - counts
                shard, slot, source = map(np.concatenate, zip(*shards))
                block, length = np.empty_like(source), np.empty_like(source)
                for s in np.unique(source).tolist():
                    own = np.flatnonzero(source == s)
                    block[own], length[own] = chosen(s, low[s] + np.arange(len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.astype(np.int64)) for a in (shard, slot)] + [pa.array(source.astype(np.int32))]
                    + [pa.array(a.astype(np.int64)) for a in (block, length)],
                    names=["shard", "slot", "number", "block", "length"])

    spark = sources.sparkSession
    parts = min(draws, 8 * spark.sparkContext.defaultParallelism)
    return spark.range(0, draws, 1, parts).mapInArrow(
        draw, "shard bigint, slot bigint, number int, block bigint, length bigint")


def mix(rows: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 12) -> DataFrame:
    """(shard, slot, start, row, id, first, n_words): the runs of words that make up the mixed corpus.

    ``rows`` come from ``measured`` and ``sources`` from ``source_targets``.
    Every slot of an output shard holds one block; its runs, in order of
    ``start``, are ``n_words`` words of document ``id`` from word ``first`` on.
    A source gives exactly its target, rounded down, and no word is taken more
    often than the target asks for passes over its source, rounded up. The
    result depends on ids, texts, sources and ``seed`` alone, but for rows equal
    in all three, which may stand for each other. Null texts have no words and
    a null source is a source of its own; without any words the mix is empty.
    """
    if not sources.filter("target >= 1").count():
        return rows.sparkSession.createDataFrame([], f"shard bigint, slot bigint, start bigint, row bigint, "
                                                     f"id {dict(rows.dtypes)['id']}, first bigint, n_words bigint")
    taken = F.least("end", "length") - F.col("start")
    # The planner takes the slots for as few as the rows that draw them, and would broadcast them all.
    runs = _slots(sources, block_words, seed).hint("merge").join(_pieces(rows, sources, block_words), ["number", "block"])
    return runs.withColumn("n_words", taken).filter("n_words > 0").select(
        "shard", "slot", "start", "row", "id", "first", "n_words")
