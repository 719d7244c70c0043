"""Judge URLs by host and path rules, and by a learned classifier elsewhere.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.ngrams import mix, text_blocks

SIZES, WIDTH = (3, 4, 5), 1 << 16  # characters of an n-gram; slots that n-grams are hashed to
LABELLED = 100_000  # labelled URLs that the classifier is trained on at most
STEPS, RATE, PENALTY = 400, 4.0, 1e-4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, else NULL.

    A rule is a host followed by the start of a path, such as ``example.org/a``.
    It fits that host and its subdomains.  Of equally long ones the one with
    the longer host wins.
    """
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), -r.find("/"), r)):
        domain, slash, start = rule.partition("/")
        at_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(at_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams of each text: (text, slot, weight), with each text's squares adding up to 1."""
    rows, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_blocks(texts):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        keys = np.zeros(len(data), dtype=np.uint64)
        for n in range(1, max(SIZES) + 1):
            keys = (keys[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
            if n in SIZES and len(keys):
                whole = text[: len(keys)] == text[n - 1 :]
                rows.append(first + text[: len(keys)][whole])
                slots.append((mix(keys[whole] + np.uint64(n)) % np.uint64(WIDTH)).astype(np.int64))
    pairs, counts = np.unique(np.concatenate(rows) * WIDTH + np.concatenate(slots), return_counts=True)
    rows, slots = pairs // WIDTH, pairs % WIDTH
    length = np.sqrt(np.bincount(rows, weights=counts**2, minlength=len(texts)))
    return rows, slots, counts / length[rows]


def train(labelled: DataFrame) -> np.ndarray | None:
    """Weights of a logistic regression on ``(url string, blocked int)``; the last is the constant.

    Rows with a NULL are left out, and of more than ``LABELLED`` rows that
    many are taken by hash.  Returns None when there is nothing to learn from: no rows, or
    one label only.
    """
    rows = (labelled.where("url IS NOT NULL AND blocked IS NOT NULL").orderBy(F.xxhash64("url"), "url", "blocked").limit(LABELLED)
            .select(_judged_text(host_of(F.col("url")), path_of(F.col("url"))).alias("text"), F.col("blocked").cast("double").alias("blocked")).toPandas())
    if rows["blocked"].nunique() < 2:
        return None
    wanted, (row, slot, value) = rows["blocked"].to_numpy(), features(pa.array(rows["text"]))
    weights = np.zeros(WIDTH + 1)
    for _ in range(STEPS):
        missed = _chance(np.bincount(row, weights=value * weights[slot], minlength=len(rows)) + weights[-1]) - wanted
        weights[:-1] -= RATE * (np.bincount(slot, weights=value * missed[row], minlength=WIDTH) / len(rows) + PENALTY * weights[:-1])
        weights[-1] -= RATE * missed.mean()
    return weights


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _judged_text(host: Column, path: Column) -> Column:
    """Host and path between marks, which tell the ends from the middle."""
    return F.concat(F.lit("^"), host, path, F.lit("$"))


def judge(pages: DataFrame, allow: list[str], block: list[str], labelled: DataFrame) -> DataFrame:
    """Add host, path, rule, verdict and the classifier's score to every row of ``pages``.

    The longest fitting rule decides.  Where none fits, the classifier blocks
    from a score of 0.5.  A NULL or malformed url has an empty host and path
    and is allowed, as there is nothing to judge; so is every url without a
    rule when the labelled table teaches nothing.  Repeated rows are judged
    alike.  Columns of ``pages`` with the names added here are replaced.
    """
    added = ["host", "path", "rule", "verdict", "score"]
    weights = pages.sparkSession.sparkContext.broadcast(train(labelled))  # WIDTH + 1 numbers

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if weights.value is None:
            return pd.Series(np.zeros(len(texts)))
        row, slot, value = features(pa.array(texts))
        return pd.Series(_chance(np.bincount(row, weights=value * weights.value[slot], minlength=len(texts)) + weights.value[-1]))

    host, path = F.col("host"), F.col("path")
    rows = pages.select(*[c for c in pages.columns if c not in added], host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(host, path, [*allow, *block])).withColumn("score", score(_judged_text(host, path)))
    learned = F.when((host != "") & (F.col("score") >= 0.5), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), learned).when(F.col("rule").isin(*block), "block").otherwise("allow")
    return rows.withColumn("verdict", verdict).select(*[c for c in pages.columns if c not in added], *added)
