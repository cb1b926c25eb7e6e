"""Packing tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut; the pieces are then fitted by best fit
decreasing: each piece, longest first, goes into the smallest gap that holds it.

Sizes are whole numbers up to the sequence length, so pieces of equal length are
one class and a match is a pair of rank ranges. One pass over the table of class
sizes on the driver settles all matches. The table is bounded by the sequence
length whatever the corpus, so there is nothing to gain from distributed rounds;
the pieces and sequences themselves stay distributed and are joined by rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# Distinct word stems whose ids a Python worker remembers before it forgets those not in use.
WORD_MEMORY = 100_000
# Pieces of one length are numbered in this many independent groups.
RANK_GROUPS = 64


def _runs(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all runs [first, first + size), one run after the other."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer never joins text across a space or line end, so each
    distinct word is encoded once and remembered.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters need none of the steps that prepare other text.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._closes = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, number in self._tokenizer.get_vocab().items():
            self._closes[number] = token.endswith("</w>")
        self._marks, _ = self._apart([".", ","])
        self._forget()

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """The encoder for ``path``, kept for the life of the Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        self._stems, self._ids, self._sizes = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def _together(self, tokenizer: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of words of letters, encoded as one text, which their last tokens divide again."""
        text = " ".join(words.to_pylist())
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self._closes[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._apart(words.to_pylist())

    def _learn(self, stems: pa.Array) -> None:
        """Encode new stems and remember them."""
        letters, ascii_ = (np.asarray(kind(stems)) for kind in (pc.utf8_is_alpha, pc.string_is_ascii))
        for own, encode in ((letters & ascii_, partial(self._together, self._bare)),
                            (letters & ~ascii_, partial(self._together, self._tokenizer)),
                            (~letters, lambda words: self._apart(words.to_pylist()))):
            chosen = stems.filter(pa.array(own))
            for start in range(0, len(chosen), 10_000):
                part = chosen.slice(start, 10_000)
                ids, sizes = encode(part)
                self._stems = pa.concat_arrays([self._stems, part])
                self._ids, self._sizes = np.append(self._ids, ids), np.append(self._sizes, sizes)

    def _known(self, stems: pa.Array) -> np.ndarray:
        """The places of distinct word stems among those remembered; the ones met for the first time are encoded."""
        found = pc.index_in(stems, self._stems)
        if len(self._stems) + found.null_count > WORD_MEMORY:
            # Frequent stems are among those in use; the rest is forgotten.
            used = np.sort(np.asarray(found.drop_null()))
            starts = np.cumsum(self._sizes) - self._sizes
            self._ids = self._ids[_runs(starts[used], self._sizes[used])]
            self._stems, self._sizes = self._stems.take(pa.array(used)), self._sizes[used]
            found = pc.index_in(stems, self._stems)
        if found.null_count:
            self._learn(stems.filter(found.is_null()))
            found = pc.index_in(stems, self._stems)
        return np.asarray(found)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of distinct words.

        ASCII words are looked up in lower case, and words without the full
        stop or comma that ends them, which is always a token of its own.
        """
        plain = pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<"))
        words = pc.if_else(plain, pc.ascii_lower(words), words)
        marked = pc.match_substring_regex(words, r"\p{L}[.,]$")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        stem = self._known(stems.dictionary)[np.asarray(stems.indices)]
        marked, commas = np.asarray(marked), np.asarray(pc.ends_with(words, ","))
        own = self._sizes[stem]
        sizes = own + marked
        ids, ends = np.empty(sizes.sum(), "<u4"), np.cumsum(sizes)[marked] - 1
        inner = np.ones(len(ids), bool)
        inner[ends] = False
        ids[inner] = self._ids[_runs((np.cumsum(self._sizes) - self._sizes)[stem], own)]
        ids[ends] = self._marks[commas[marked].astype(int)]
        return ids, sizes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text; nulls are not allowed."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids, sizes = self._distinct(coded.dictionary)
        word = np.asarray(coded.indices)
        ends = np.append(0, np.cumsum(sizes[word]))
        last_words = np.cumsum(np.asarray(words.value_lengths()))
        yield from np.split(ids[_runs((np.cumsum(sizes) - sizes)[word], sizes[word])], ends[last_words[:-1]])


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """(id column, piece, start, length, ids_crc32): every document's tokens and an end token, cut at ``capacity``.

    ``tokenizer`` is the path of a tokenizers file that every executor can
    read. Null texts are empty and give the end token alone. A repeated id
    gives its pieces once per row.
    """
    kind = dict(docs.dtypes)[id_column]
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for row, ids in enumerate(encoder.encode(part.column("text").fill_null(""))):
                    ids = np.concatenate([ids, end])
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(own))
                        sums.append(zlib.crc32(own.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"])
            pa.default_memory_pool().release_unused()  # the worker stays, but other stages need the memory

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint").withColumnRenamed(
        "id", id_column)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit matches for ``counts`` pieces per length.

    Each match (length, first_rank, number, first_sequence, offset) puts that
    many pieces of one length, from a rank on, at one offset of as many
    consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of sequences (first, number)
    sizes: list[int] = []
    matches, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                # No gap holds this length: open as many sequences as full ones need.
                number = -(-left // (capacity // length))
                leave(capacity, opened, number)
                opened += number
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            taken = min(number, left)
            matches.append((length, rank, taken, first, capacity - size))
            leave(size, first + taken, number - taken)
            leave(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return matches


def pack(pieces: DataFrame, capacity: int = 2048, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each in sequences of ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and is read several
    times, so it should be stored. Offsets in a sequence are gapless from 0.
    Pieces equal in length and ``order_by`` may take each other's place.
    """
    group = F.pmod(F.xxhash64(*order_by), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("__group", group)
    sizes = grouped.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, int] = defaultdict(int)
    offsets = []
    for length, number, n in sorted(map(tuple, sizes)):
        offsets.append((length, number, counts[length]))
        counts[length] += n
    spark = pieces.sparkSession
    within = Window.partitionBy("length", "__group").orderBy(*order_by)
    before = spark.createDataFrame(offsets, "length bigint, __group int, __before bigint")
    ranked = grouped.withColumn("__rank", F.row_number().over(within) - 1).join(F.broadcast(before), ["length", "__group"])
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__before"))

    by_length = defaultdict(list)
    for length, rank, number, first, offset in sweep(counts, capacity):
        by_length[length].append((rank, first, offset))
    matches = spark.createDataFrame(list(by_length.items()), "length bigint, __matches array<struct<r:bigint,s:bigint,o:bigint>>")

    # The matches of a length are in order of rank; a piece belongs to the last one that begins at or before its own.
    run = F.element_at(F.filter("__matches", lambda m: m["r"] <= F.col("__rank")), -1)
    placed = ranked.join(F.broadcast(matches), "length").withColumn("__run", run)
    return placed.select(*pieces.columns, (F.col("__run.s") + F.col("__rank") - F.col("__run.r")).alias("sequence_id"),
                         F.col("__run.o").alias("offset"))
