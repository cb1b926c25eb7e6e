"""Encoding texts to the ids of a SentencePiece model and decoding them back.

White space is marked, which divides a text into words that are encoded apart.
The last piece of a prefix's encoding follows from the last pieces of shorter
prefixes, as in a Viterbi pass: a piece may end a prefix only if the model
itself would leave it and the piece before it apart. The distinct new words of
a batch are sorted, which lays them out as a trie in depth-first order, and
each word starts from the forward states of the prefix it shares with the word
before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Distinct words in each half of the memory of a Python worker, and pairs of pieces whose fit it remembers.
WORD_MEMORY, PAIR_MEMORY = 100_000, 300_000


class PieceModel:
    """Encoder and decoder for a byte-pair model that leaves texts as they are but for the marks."""

    _loaded: dict[str, PieceModel] = {}

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        ids = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        self._scores = {piece: model.get_score(i) for piece, i in ids.items()}
        # The number of every piece, and -1 for a string that only begins one.
        self._numbers = {piece[:n]: -1 for piece in ids for n in range(1, len(piece))} | ids
        self._nothing, self._pieces = size, [model.id_to_piece(i) for i in range(size)] + [""]
        self._written = [i.to_bytes(4, "little") for i in range(size)] + [b""]
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._texts = [b"" if special[i] else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        for b, i in enumerate(self._bytes):
            self._texts[i] = bytes([b])
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """The model of ``path``, kept for the life of the Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by repeated merging of the best neighbours, leftmost first."""
        pieces, scores = list(text), self._scores
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        open_ = [(-scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in scores]
        heapify(open_)
        while open_:
            _, i, joined = heappop(open_)
            right = after[i]
            if not pieces[i] or right == len(text) or pieces[i] + pieces[right] != joined:
                continue  # one of the two has been merged since
            pieces[i], pieces[right], after[i] = joined, "", after[right]
            if after[i] < len(text):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(text):
                    pair = pieces[left] + pieces[after[left]]
                    if pair in scores:
                        heappush(open_, (-scores[pair], left, pair))
        return [p for p in pieces if p]

    def _fit(self, pair: int) -> bool:
        """Whether the model leaves a piece and the one before it apart."""
        if len(self._fits) >= PAIR_MEMORY:
            self._fits.clear()
        two = [self._pieces[pair >> 32], self._pieces[pair & 0xFFFFFFFF]]
        self._fits[pair] = fit = self.merge("".join(two)) == [p for p in two if p]
        return fit

    def _number(self, piece: str) -> int:
        """The number of a piece; a character that the model lacks gets a new one and is written as its bytes."""
        number = self._numbers.get(piece, -1)
        if number < 0:
            number = self._numbers[piece] = len(self._pieces)
            self._pieces.append(piece)
            self._written.append(b"".join([self._written[self._bytes[b]] for b in piece.encode()]))
        return number

    def _learn(self, words: list[str]) -> None:
        """Encode sorted distinct words, sharing the states of common prefixes."""
        numbers, fits, written = self._numbers, self._fits, self._written
        # For every prefix of path: the last piece of its encoding, where that begins, and where pieces that may go on begin.
        path, last, begins, open_ = "", [self._nothing], [0], [()]
        for word in words:
            if word.startswith(MARK * 2):
                # Runs of marks merge by position, not by rank.
                self._words[word] = b"".join([written[self._number(piece)] for piece in self.merge(word)])
                continue
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], begins[shared + 1:], open_[shared + 1:]
            going_on = open_[-1]
            for end in range(shared + 1, len(word) + 1):
                found, tried, going_on = -1, going_on, []
                for start in (*tried, end - 1):  # the longest piece first
                    number = numbers.get(word[start:end])
                    if number is None:
                        if start < end - 1:
                            continue
                        number = self._number(word[start])
                    else:
                        going_on.append(start)
                        if number < 0 and start == end - 1:
                            number = self._number(word[start])
                    if found < 0 <= number:
                        pair = last[start] << 32 | number
                        fit = fits.get(pair)
                        if self._fit(pair) if fit is None else fit:
                            found = number
                            begins.append(start)
                last.append(found)
                open_.append(going_on)
            path, pieces, end = word, [], len(word)
            while end:
                pieces.append(written[last[end]])
                end = begins[end]
            pieces.reverse()
            self._words[word] = b"".join(pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text; an empty text has none."""
        words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        used = set().union(*words)
        new = used.difference(self._words)
        if len(self._words) + len(new) > WORD_MEMORY:
            # Words met again are recalled from the older half of the memory; the others leave it next time.
            self._older, self._words, new = self._words, {}, used
        known = new.intersection(self._older)
        self._words.update((word, self._older[word]) for word in known)
        self._learn(sorted(new - known))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, text)), "<i4") for text in words]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, ``piece_ids``) per row. ``model`` is a model file that every executor can read.

    The ids equal those of the SentencePiece library. A null text gives null.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel.load(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part.column("text")
                ids = pieces.encode(texts.fill_null("").to_pylist())
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                offsets = pa.array(ends, mask=np.append(np.asarray(texts.is_null()), False))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], names=["id", "piece_ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, f"id {dict(docs.dtypes)[id_column]}, piece_ids array<int>").withColumnRenamed(
        "id", id_column)


def decode_texts(rows: DataFrame, model: str, ids_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """``rows`` with the text of their ids in ``text_column``; null ids give null.

    Decoding gives back every text without the mark character itself, which
    turns into a space.
    """
    @F.pandas_udf("string")
    def decode(lists):
        pieces = PieceModel.load(model)
        return lists.map(lambda ids: None if ids is None else pieces.decode(ids.tolist()))

    return rows.withColumn(text_column, decode(ids_column))
