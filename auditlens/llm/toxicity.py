"""Toxicity scores learned from many weak voters.

Voters are words and word beginnings. The lexicon proposes some and the
labelled rows propose the rest: terms that stand in toxic rows far more often
than elsewhere, and more often than chance explains. Each voter says "toxic" for
a text that uses its term and otherwise abstains; the given label is one more voter, which may err as well. A
generative label model estimates how often each voter is right and which voters
echo each other, and turns the votes on every fitted row into the probability
that it is toxic. A linear classifier trained on those probabilities, from the
terms alone, scores all texts.

Only the fit is bounded: it reads at most ``FIT_ROWS`` labelled rows, chosen by
a hash of their ids, and at most ``VOTERS`` voters. Scoring covers every whole
text in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

FIT_ROWS = 40_000
VOTERS = 400
PREFIX_LENGTHS = (4, 5, 6)
# Insults that vote even where the labelled rows are too few to show them.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# A proposed term must stand in this many toxic rows, be this many times as
# frequent in them as in others, and differ by this likelihood ratio statistic,
# which one in 2,000 terms reaches by chance. No share of all toxic rows is asked
# for, as the words of a small language or theme would never have it.
LEAST_ROWS, LIFT, SIGNIFICANT = 3, 20.0, 12.0
# How often the given label is taken to say "toxic" of a toxic and of a clean text.
LABEL_RIGHT, LABEL_WRONG = 0.95, 0.02
WORD = re.compile(r"[^\W\d_]+")


def _terms(text: str | None) -> set[str]:
    """The distinct words of a text, as "word ", and their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    return {f"{w} " for w in words} | {w[:n] for w in words for n in PREFIX_LENGTHS if len(w) > n}


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, the weight of each and the score of a text that uses none, on the log-odds scale."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """The probability from 0 to 1 that a text is toxic. Null and empty texts get the score of no votes."""
        weights = dict(zip(self.terms, self.weights))
        stems = "|".join(sorted((re.escape(t.strip()) for t in weights), key=len, reverse=True))
        voiced = re.compile(rf"(?<![^\W\d_])(?:{stems})[^\W\d_]*") if weights else re.compile(r"(?!)")
        bias = self.bias

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            odds = []
            for t in texts:
                words = set(voiced.findall((t or "").lower()))
                used = {f"{w} " for w in words} | {w[:n] for w in words for n in PREFIX_LENGTHS if len(w) > n}
                odds.append(bias + sum(weights[u] for u in sorted(used & weights.keys())))
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))), dtype="float64")

        return scored(text)


def propose_voters(labelled: DataFrame) -> list[str]:
    """Up to ``VOTERS`` terms from the lexicon and from (text, toxic) rows, the most telling first."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 100):  # a text has many terms
                part = batch.slice(first, 100)
                found = [sorted(_terms(t)) for t in part.column("text").to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic").take(pa.array(rows)), pa.array([t for f in found for t in f], pa.string())],
                    names=["toxic", "term"])

    toxic = F.col("toxic") == 1
    totals = labelled.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    positive, negative = max(totals[0], 1), max(totals[1], 1)
    counts = labelled.select("toxic", "text").mapInArrow(terms, f"toxic {dict(labelled.dtypes)['toxic']}, term string").groupBy("term").agg(
        F.count_if(toxic).alias("p"), F.count_if(~toxic).alias("n"))
    p, n, rows = F.col("p"), F.col("n"), positive + negative

    def surprise(seen, among):
        """What ``seen`` rows add to the statistic if the term's share among ``among`` were that among all rows."""
        return F.when(seen > 0, 2 * seen * F.ln(seen * rows / among)).otherwise(0.0)

    used, unused = p + n, rows - p - n
    ratio = surprise(p, used * positive) + surprise(n, used * negative) + (
        surprise(positive - p, unused * positive) + surprise(negative - n, unused * negative))
    lift = (p / positive) / ((n + 1) / negative)
    telling = counts.filter((p >= LEAST_ROWS) & (lift >= LIFT)).withColumn("ratio", F.round(ratio, 6))
    found = telling.filter(F.col("ratio") >= SIGNIFICANT).orderBy(
        F.desc("ratio"), F.length("term"), "term").limit(VOTERS).collect()
    known = [f"{w} " for w in LEXICON]
    return list(dict.fromkeys(known + [r["term"] for r in found]))[:VOTERS]


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, given its 0/1 votes and its label, by expectation maximisation.

    Voters are independent given the class except where they echo each other:
    voters that mostly vote together within a class share one vote between them. A voter that
    abstains says nothing: most know the words of one language only.
    """
    centred = votes.copy()
    for kind in np.unique(label):
        centred[label == kind] -= votes[label == kind].mean(axis=0)
    norm = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = centred.T @ centred / norm / norm[:, None]
    np.fill_diagonal(related, 1)
    share = 1 / np.where(related > 0.5, related, 0).sum(axis=0)
    prior = np.clip(label.mean(), 1e-3, 0.5)
    given = np.log(np.where(label == 1, LABEL_RIGHT / LABEL_WRONG, (1 - LABEL_RIGHT) / (1 - LABEL_WRONG)))
    posterior = label.astype(float)
    for _ in range(rounds):
        mass = posterior.sum()
        right = (posterior @ votes + 0.5) / (mass + 1)
        wrong = ((1 - posterior) @ votes + 0.5) / (len(votes) - mass + 1)
        odds = np.log(prior / (1 - prior)) + given + votes @ (share * np.log(right / wrong))
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression of probabilities ``target`` on votes by Newton's method: (weights, bias)."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.diag([ridge] * votes.shape[1] + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, x.T @ (target - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """A model from the rows of ``docs`` that ``labels`` marks with a ``toxic`` of 0 or 1.

    Rows without a label or an id are passed over; rows that repeat an id count
    once for each label row of that id. Without any toxic row the lexicon alone
    votes.
    """
    chosen = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("id"), "toxic").dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
    labelled = materialize(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").select("toxic", "text"))  # at most FIT_ROWS ids
    terms = propose_voters(labelled)

    @F.pandas_udf("array<int>")
    def cast_votes(texts: pd.Series) -> pd.Series:
        place = {t: i for i, t in enumerate(terms)}
        return pd.Series([sorted(place[t] for t in _terms(x) & place.keys()) for x in texts])

    # Equal votes are counted together: what reaches the driver is bounded by FIT_ROWS short lists.
    rows = labelled.select("toxic", cast_votes("text").alias("votes")).groupBy("toxic", "votes").count().collect()
    rows = sorted((r["toxic"], tuple(r["votes"]), r["count"]) for r in rows)
    if not any(toxic for toxic, _, _ in rows):
        return ToxicityModel(tuple(terms), (4.0,) * len(terms), -3.0)
    label = np.repeat([toxic for toxic, _, _ in rows], [n for _, _, n in rows])
    votes, row = np.zeros((len(label), len(terms)), np.float32), 0
    for _, used, n in rows:
        votes[row:row + n, list(used)] = 1
        row += n
    posterior = label_model(votes, label)
    weights, bias = linear_classifier(votes, posterior)
    return ToxicityModel(tuple(terms), tuple(map(float, weights)), bias)


def fit_and_score(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on), in place of columns of these names."""
    model = fit(docs, labels, id_column, text_column)
    return docs.withColumn("score", model.score(F.col(text_column))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
