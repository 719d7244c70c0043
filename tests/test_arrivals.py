"""Replayed arrivals against a loop that looks at everything anew after each batch."""

import random

from courtside import model
from courtside.plans.store import Store
from courtside.sources.html import parse_page
from courtside.streaming import arrivals

FETCHES = ("arrival_order int, competition string, season int, family string, page int, batch int, "
           "fetched_at timestamp, arrival_id long, lines long")


def loop(fetches):
    """``fetches``: tuples in the order of FETCHES."""
    out = set()
    for key in {f[:3] for f in fetches}:
        own = [f for f in fetches if f[:3] == key]
        for batch in sorted({f[5] for f in own}):
            page = {}
            for f in sorted((f for f in own if f[5] <= batch), key=lambda f: f[6:8]):
                page[f[3:5]] = f
            short = [f[4] for f in page.values() if f[8] is not None and f[8] < 100]
            needed = [(family, n) for family in model.FAMILIES for n in range(1, min(short, default=0) + 1)]
            if needed and all(k in page and page[k][8] is not None for k in needed):
                out |= {(*key, *k, batch, page[k][7], page[k][8]) for k in needed}
                break
    return out


def test_made_up_arrivals(spark):
    import datetime
    rng, fetches = random.Random(6), []
    for order in (1, 2):
        for season in range(12):
            for family in model.FAMILIES:
                for page in range(1, rng.choice([2, 3, 4])):
                    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                        at = datetime.datetime(2021, 1, rng.randint(1, 4))
                        lines = rng.choice([100, 100, 40, 0, None])
                        fetches.append((order, "L", season, family, page, rng.randrange(5), at, len(fetches), lines))
    got = arrivals.emitted_pages(spark.createDataFrame(fetches, FETCHES))
    want = loop(fetches)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 10


def test_stored_arrivals(spark, small):
    stored = {tuple(r) for r in Store(spark, small).per36.select(*model.COHORT).distinct().collect()}
    fetches = []
    for r in spark.read.parquet(f"{small}/page_arrivals.parquet").collect():
        if r.http_status != 200 or not (r.html or "").rstrip().lower().endswith("</html>"):
            continue
        parts = r.url.split("/")
        at = next(i for i, p in enumerate(parts) if p in model.FAMILIES)
        name = {"nba": "NBA", "dleague": "DLeague"}.get(parts[3]) or parts[6]
        if (name, int(parts[at - 1])) in stored:
            continue
        rows = [x for x in parse_page(0, r.html, ())[0] if x["table_no"] == 0]
        lines = sum(x["row_no"] is not None for x in rows) if rows else None
        fetches.append((r.arrival_order, name, int(parts[at - 1]), parts[at], int(parts[-1]), r.batch, r.fetched_at, r.arrival_id, lines))
    got = {tuple(r) for r in arrivals.stream_stat_pages_order(spark, small).collect()}
    assert got == loop(fetches) and {g[0] for g in got} == {1, 2, 3}
