"""Operators for training text against brute force, round trips and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import exact_dedup, jaccard_join, licences, mixing, nearest, pieces, quality, sharding, url_filter

DOCS = "doc_id long, text string, lang string, source string, slot string"


def made_up(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta rho sigma tau phi chi psi omega kappa".split()) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, near copies, a shared passage, and odd texts."""
    rng = random.Random(5)
    base = [made_up(rng, rng.randint(5, 300)) for _ in range(40)]
    rows = list(base) + [base[3].upper(), base[3], base[7]]
    for k in range(12):
        words = base[1].split() if k % 2 else (made_up(random.Random(99), 200)).split()
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    shared = made_up(rng, 60)
    rows += [made_up(rng, 80) + " " + shared + " " + made_up(rng, 30), made_up(rng, 20) + "\n" + shared, None, "", " \n", "one", "one two", "one TWO"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_equal_texts(spark, docs, texts):
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault((t or "").lower(), []).append(k)
    want = {(k, max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert {tuple(r)[:4] for r in exact_dedup.equal_texts(docs).collect()} == want
    assert exact_dedup.drop_equal_texts(docs.union(docs)).count() == len(groups)
    assert exact_dedup.equal_texts(empty(spark)).count() == 0


@pytest.mark.parametrize("block", [3, 256])
def test_similar_groups(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert {tuple(r) for r in jaccard_join.similar_groups(docs, 4, 85).collect()} == want
    assert jaccard_join.similar_groups(empty(spark), 4, 85).count() == 0


def test_mix_keeps_targets(spark, docs):
    parts = {"a": 517, "b": 300, "c": 182, "": 1}
    order, placed = mixing.slot_order(parts), Counter()
    for slot, (name, _) in enumerate(order, 1):
        placed[name] += 1
        assert all(abs(placed[n] - slot * p / mixing.CYCLE) < 1 for n, p in parts.items())
    mixed = mixing.mix(docs, block_characters=500)
    assert mixed.count() == docs.count() and mixed.where("slot IS NULL").count() == 0
    assert mixing.in_mixed_order(docs).columns == docs.columns
    assert mixing.mix(empty(spark)).count() == 0


def test_pieces_equal_the_library(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    model, own = SentencePieceProcessor(model_file=pieces.default_model()), pieces.Pieces.load(pieces.default_model())
    rng = random.Random(3)
    odd = ["".join(rng.choice("aeinrt  \n\tthé语▁.<s>0") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    for text in [*filter(None, texts), *odd, "thintheration" * 500, "  a  b "]:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == model.encode(text)
    rows = pieces.encode_texts(docs, pieces.default_model()).collect()
    assert all(r.restored for r in rows if r.ids is not None) and sum(r.ids is None for r in rows) == 1


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [math.nan] * 16, 1), (9004, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    hits = total = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        true = [k for k in np.lexsort((np.arange(1500), -scores.round(12))) if k != query][:20]
        hits, total = hits + len(set(true) & set(own["vec_id"])), total + 20
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
    assert total == 75 * 20 and hits / total >= 0.9
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_licences(spark, texts):
    rows = [(1, "Some words.\nReleased under the MIT licence.\nReleased under the MIT License.\nMore."), (2, None), (3, texts[0]),
            (4, "x\n\n" + licences.TEMPLATES["ISC text"].replace("for any", "for\nany") + "\n\ny")]
    found = {(r.doc_id, r.licence) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT notice"), (4, "ISC text")}


def test_url_rules_and_classifier(spark):
    labelled = spark.createDataFrame([(f"http://{w}{k}.net/{k}", b) for k in range(20) for w, b in (("casino", 1), ("library", 0))], "url string, blocked int")
    urls = ["http://A.Example.org/es/1?x", "http://example.org/fr", "http://casino77.net/3", "http://library5.net", None, "nothing", "http://org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, ["org/"], ["example.org/es/"], labelled).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/fr", "org/", "allow"), ("casino77.net", "/3", None, "block"),
                   ("library5.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "/es/", "org/", "allow")]


def test_quality_on_held_out_text(spark):
    rng = random.Random(4)
    rows = [(k, made_up(rng, 60), "en") for k in range(200)] + [(k, "".join(rng.choice("#$%XQZ|! ") for _ in range(300)), "en") for k in range(200, 220)] + [(300, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert len(kept & set(range(100, 200))) >= 90 and not kept & {*range(200, 220), 300}
    assert quality.judge(docs, labels.limit(0)).where("kept").count() == 220


def test_shards(spark, docs):
    names = [f"n{k}" for k in range(7)]
    table, smaller = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, smaller) if a != 6) < 1009 * 0.2
    placed = sharding.place(docs, "doc_id", names, 1009)
    assert placed.count() == docs.count() and placed.where("shard IS NULL").count() == 0
    assert sharding.place(empty(spark), "doc_id", names, 1009).count() == 0


def test_nearest_with_queries_of_another_length(spark):
    """Most queries are too short for the table's vectors; the others still find theirs."""
    rows = [(k, [float(k), 1.0, 2.0]) for k in range(1, 40)]
    asked = [(k, [1.0, 1.0]) for k in range(100, 110)] + [(7, [1.0, 0.0, 0.0])]
    vectors, queries = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, asked))
    found = nearest.nearest(vectors, queries, 3).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(7, 1, 39, 39.0), (7, 2, 38, 38.0), (7, 3, 37, 37.0)]
