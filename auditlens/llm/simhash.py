"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

Fingerprints are compared by the generalised pigeonhole principle. The 64 bits
are grouped into parts, correlated bits together, and each part gets its own
threshold so that two fingerprints within ``max_distance`` bits agree within
the threshold in at least one part. Dynamic programming chooses the thresholds
with the fewest expected candidates; -1 leaves a part out. Each fingerprint
then probes the lists of every part and the candidates are verified.

Copies share a fingerprint and meet once. Where many fingerprints stand in one
list, as near copies of one text do, they are not paired: two fingerprints at
distance two or less share a neighbour one bit away from both, so grouping by
those neighbours links the same components with a fixed number of rows each.
"""

from __future__ import annotations

from itertools import repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.operators.graph import connected_components
from auditlens.session import materialize

BITS = 64
# Fingerprints from which the grouping of bits and the candidate counts are
# estimated. They steer the cost of the search, never its result.
SAMPLE_ROWS = 2048
# Lists longer than this are linked through shared neighbours instead of pairs.
LONG_LIST = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, 0 for a text without words.

    A-Z count as lower case and words end at ASCII white space. A text shorter
    than a shingle is one shingle. A bit is set if over half of the shingle
    hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    ones, step = np.zeros(BITS, np.int64), 1 << 16
    total = len(words) - shingle + 1
    for start in range(0, total, step):
        part = words[start:start + step + shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8)
        ones += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the ``fingerprint`` (bigint) of its whole texts, replacing a column of that name."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", hashed(F.col(text_column)))


def correlated_groups(bits: np.ndarray, parts: int) -> list[list[int]]:
    """The columns of a 0/1 sample dealt into ``parts`` even groups, each grown from its most correlated bits."""
    spread = bits - bits.mean(axis=0)
    norm = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / norm / norm[:, None]
    left, groups = list(range(bits.shape[1])), []
    for k in range(parts, 0, -1):
        size = -(-len(left) // k)
        group = [max(left, key=lambda b: related[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: related[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one per part and ``total`` in sum, with the least summed cost.

    ``costs[i][t + 1]`` is the expected number of candidates of part i at threshold t.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(part, start=-1):
                option = (cost + extra, [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total]


def plan_parts(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[int, list[int], int]]:
    """(part, bits, threshold) for the cheapest grouping of the bits; parts left out are not listed."""
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
    plans = []
    for parts in range(max(2, max_distance), max_distance + 3):
        groups, costs = correlated_groups(bits, parts), []
        for group in groups:
            own = bits[:, group]
            ones = own.sum(axis=1)
            apart = (ones[:, None] + ones - 2 * own @ own.T)[np.triu_indices(len(own), 1)]
            cost = [0.0]
            for t in range(max_distance + 1):
                ball = sum(comb(len(group), k) for k in range(t + 1))
                near = max(float((apart <= t).mean()) if len(apart) else 0.0, ball / 2.0 ** len(group))
                cost.append(ball + rows * near)
            costs.append(cost)
        cost, thresholds = allocate_thresholds(costs, max_distance - parts + 1)
        plans.append((cost, [(i, g, t) for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0]))
    return min(plans)[1]


def _mask(bits: list[int]) -> int:
    """The signed 64-bit integer with these bits set, bit 0 being the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _within(value: Column, bits: list[int], distance: int) -> Column:
    """Array of all values that differ from ``value`` in at most ``distance`` of ``bits``."""
    flips = [[]]
    for _ in range(distance):
        flips += [[*f, b] for f in flips for b in bits if not f or b > f[-1]]
    masks = sorted({_mask(f) for f in flips})
    return F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: value.bitwiseXOR(m))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst) links that connect all of the distinct ``fingerprint`` rows within ``max_distance`` bits.

    Every link holds; of a long list only enough links to connect it are
    returned. ``max_distance`` is 1 or 2.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    fp = F.col("fingerprint")
    sample = [r[0] for r in fingerprints.orderBy(F.xxhash64(fp)).limit(SAMPLE_ROWS).collect()]
    if len(sample) < 2:
        return fingerprints.select(fp.alias("src"), fp.alias("dst")).limit(0)
    plan = plan_parts(np.array(sample, np.int64), fingerprints.count(), max_distance)

    def in_part(number, values):
        return F.transform(values, lambda v: F.struct(F.lit(number).alias("part"), v.alias("value")))

    def rows(near):
        return fingerprints.select("fingerprint", F.inline(F.flatten(F.array(*[
            in_part(number, near(bits, t)) for number, bits, t in plan]))))

    lists = rows(lambda bits, t: F.array(fp.bitwiseAND(F.lit(_mask(bits)))))
    probes = rows(lambda bits, t: _within(fp.bitwiseAND(F.lit(_mask(bits))), bits, t))
    long = lists.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LONG_LIST)
    long = materialize(long.select("part", "value"))
    key = ["part", "value"]
    pairs = probes.join(long, key, "left_anti").join(lists.withColumnRenamed("fingerprint", "other"), key).filter(
        (fp != F.col("other")) & (F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_distance))
    crowded = probes.join(long, key, "left_semi").select("fingerprint").distinct()
    # At most one member per bit and the neighbour itself share a neighbour.
    neighbours = crowded.select("fingerprint", F.explode(_within(fp, list(range(BITS)), 1)).alias("neighbour"))
    if max_distance == 1:
        # The smallest member may be two bits from the others: link to the neighbours that exist.
        met = neighbours.join(fingerprints.select(fp.alias("other")), F.col("neighbour") == F.col("other"))
    else:
        first = F.min("fingerprint").over(Window.partitionBy("neighbour"))
        met = neighbours.select("fingerprint", first.alias("other"))
    through = met.select("fingerprint", "other").filter(
        (fp != F.col("other")) & (F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_distance))
    return pairs.select(fp.alias("src"), F.col("other").alias("dst")).unionByName(
        through.select(fp.alias("src"), F.col("other").alias("dst")))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id column, ``fingerprint``, ``component_id``) per row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links, the row's
    own included. Null and empty texts have fingerprint 0 and link like others.
    Null ids are passed over when the smallest id is taken.
    """
    hashed = with_fingerprint(docs.select(F.col(id_column), F.col(text_column).alias("__text")), "__text", shingle)
    hashed = materialize(hashed.select(id_column, "fingerprint"))
    classes = hashed.groupBy("fingerprint").agg(F.min(id_column).alias("__first"))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "__first", F.coalesce("component", "fingerprint").alias("__root"))
    smallest = rooted.groupBy("__root").agg(F.min("__first").alias("component_id"))
    by_fingerprint = rooted.join(smallest, "__root").select("fingerprint", "component_id")
    return hashed.join(by_fingerprint, "fingerprint").select(id_column, "fingerprint", "component_id")


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
