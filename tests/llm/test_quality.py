"""The language model is whole, and rare words count like frequent ones."""

import random

import pytest

from courtside.llm import quality


def test_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), "en") for k in range(80)] + [(80, None, "en"), (None, "abc abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parts, contexts = quality.probabilities(quality.count_ngrams(docs.where("doc_id < 40")))
    table = {(r.n, r.gram): r.part for r in parts.collect()}
    rest = {(r.n, r.context): r.rest for r in contexts.collect()}

    def cost(text):
        total = 0.0
        for word in (text or "").split():
            letters = f" {word} ".encode()
            for end in range(2, len(letters) + 1):
                chance = 1 / 256
                for n in range(1, min(end, quality.ORDER) + 1):
                    gram = int.from_bytes(letters[end - n : end], "big")
                    chance = table.get((n, gram), 0.0) + rest.get((n, gram >> 8), 1.0) * chance
                total -= quality.np.log(chance)
        return total

    costs = quality.materialize(quality.word_costs(quality.distinct_words(docs), parts, contexts))
    for held in (1_000_000, 20):
        monkeypatch.setattr(quality, "FREQUENT_WORDS", held)
        got = {r.doc_id: r.cost for r in quality.text_costs(docs, costs).collect()}
        assert got == pytest.approx({k: cost(text) for k, text, _ in rows})
    got = {r.doc_id: r.cost for r in quality.text_costs_in_place(docs, quality.HeldModel(parts, contexts)).collect()}
    assert got == pytest.approx({k: cost(text) for k, text, _ in rows})


def test_decisions_do_not_depend_on_where_the_model_is(spark, small, monkeypatch):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    held = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    monkeypatch.setattr(quality, "HELD_NGRAMS", 0)
    joined = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert held.keys() == joined.keys() and len({r.kept for r in held.values()}) == 2
    for k, row in held.items():
        assert row.kept == joined[k].kept and row.perplexity == pytest.approx(joined[k].perplexity)
