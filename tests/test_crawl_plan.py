"""Pages that a load still needs."""

from courtside.plans import crawl_plan


def test_listing_goes_on_after_full_pages(spark):
    base = "https://h.example/nba/stats/2020"
    url = "{}/{}/All/player/All/asc/{}".format
    held = [(url(base, f, n), rows) for f, counts in {"Per_36": [5, 5, 2], "Misc_Stats": [5, 5, 5], "Advanced_Stats": [5, 5]}.items()
            for n, rows in enumerate(counts, 1)] + [(url(base, f, 4), 5) for f in ("Per_36", "Misc_Stats", "Advanced_Stats")]
    sources = [(2, "nba", base), (3, "international", "https://h.example/international/league/1/A/stats/2020")]
    got = crawl_plan.needed_stats_pages(spark.createDataFrame(sources, "source_rank int, kind string, base string"),
                                        spark.createDataFrame(held, "url string, rows long"), page_size=5).collect()
    assert {(r.source_rank, r.page) for r in got} == {(2, 1), (2, 2), (2, 3), (3, 1)} and len(got) == 12
    assert sources[1][2] + "/Misc_Stats/All/All/player/All/asc/1" in {r.url for r in got}
