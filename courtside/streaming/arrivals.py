"""Replay the streaming page load in other orders of arrival.

Pages may be fetched again while the load runs, and a competition-season
(cohort) is emitted as soon as its pages are complete.  So the order of arrival decides
which fetch of a page is used.  The replay tells for each order which one it was, and when.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model
from courtside.plans.store import Store
from courtside.session import materialize
from courtside.sources import crawl as CR
from courtside.sources import html as H

STREAM = ["arrival_order", *model.COHORT]  # each cohort of each stream has a state of its own
EMITTED = ("arrival_order int, competition string, season int, family string, page int, "
           "emitted_batch int, arrival_id long, lines long")


def complete_pages(held: dict[tuple[str, int], tuple], page_size: int = model.PAGE_SIZE) -> list[tuple[str, int]]:
    """The pages (family, number) that make a cohort complete; none if any is missing.

    ``held`` has each page's fetch: its time, arrival_id and lines (None without a main table).
    """
    short = [page for (_, page), fetch in held.items() if fetch[2] is not None and fetch[2] < page_size]
    needed = [(family, page) for family in model.FAMILIES for page in range(1, min(short, default=0) + 1)]
    return needed if all(held.get(key, (None, None, None))[2] is not None for key in needed) else []


def _replay(key: tuple, fetches: pd.DataFrame) -> pd.DataFrame:
    """Take one cohort's fetches batch by batch, and emit its pages once they are complete."""
    held: dict[tuple[str, int], tuple] = {}
    for batch, arrived in fetches.sort_values("batch").groupby("batch"):
        for family, page, at, arrival, lines in zip(*(arrived[c] for c in ("family", "page", "fetched_at", "arrival_id", "lines"))):
            fetch = (at, arrival, None if pd.isna(lines) else int(lines))
            if (family, page) not in held or fetch[:2] > held[family, page][:2]:
                held[family, page] = fetch
        if pages := complete_pages(held):
            rows = [(*key, family, page, batch, *held[family, page][1:]) for family, page in pages]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in EMITTED.split(", ")])
    return pd.DataFrame(columns=[c.split()[0] for c in EMITTED.split(", ")])


def emitted_pages(fetches: DataFrame) -> DataFrame:
    """The fetch of each page that every stream emits, and the batch after which it does.

    ``fetches`` has arrival_order, competition, season, family, page, batch,
    fetched_at, arrival_id and lines, NULL for a page without a main table.  A state holds
    one cohort's pages, without their HTML.
    """
    return fetches.groupBy(*STREAM).applyInPandas(_replay, EMITTED)


def stream_stat_pages_order(spark: SparkSession, root: str) -> DataFrame:
    """Emitted pages of every order in ``page_arrivals``, for cohorts without stored per-36 lines."""
    arrivals = H.spread(spark.read.parquet(f"{root.rstrip('/')}/page_arrivals.parquet").withColumnRenamed("arrival_id", "page_id"))
    base, family, page = CR.stats_page_key(F.col("url"))
    competition, season = CR.cohort_of_stats_url(base)
    stored = Store(spark, root).per36.select(*model.COHORT).distinct().transform(materialize)
    usable = (arrivals.where(CR.usable_fetch(require_complete=True) & CR.stats_page(F.col("url")))
              .withColumns({"competition": competition, "season": season, "family": family, "page": page})
              .join(stored, model.COHORT, "left_anti"))
    lines = (H.table_rows(usable).where("table_no = 0").groupBy("page_id").agg(F.count("row_no").alias("lines")))
    fetches = usable.select("page_id", "arrival_order", "batch", "fetched_at", *model.COHORT, "family", "page")
    return emitted_pages(fetches.join(lines, "page_id", "left").withColumnRenamed("page_id", "arrival_id"))
