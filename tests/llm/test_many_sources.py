"""Every source has its own share of the mix, however many there are."""

from collections import Counter

from courtside.llm import mixing


def test_a_thousand_equal_sources(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('s', id % 1000) AS source", "repeat('a', 100) AS text")
    rows = mixing.mix(docs, block_characters=100).select("doc_id", "source", "mix_source", "release", "deadline", "slot").collect()
    assert len(rows) == 5_000 and all(r.mix_source == r.source for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in rows)
    recipe = mixing.tempered_recipe(mixing.source_sizes(docs))
    assert sum(recipe.values()) == 10_010 and Counter(recipe.values()).most_common(1)[0][1] >= 980
    assert {n for name, n in recipe.items() if name != mixing.OTHERS} <= {10, 11}


def test_smallest_sources_share_a_weight_beyond_the_bound(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "x" * (10 + i % 3)) for i in range(30)] + [(30, None, "y"), (31, "d", None)],
                                 "doc_id long, source string, text string")
    recipe = mixing.tempered_recipe(mixing.source_sizes(docs), named=2)
    assert set(recipe) == {"b", "c", mixing.OTHERS}
    rows = mixing.mix(docs, recipe).collect()
    assert len(rows) == 32 and Counter(r.mix_source for r in rows) == {"b": 10, "c": 10, mixing.OTHERS: 12}
