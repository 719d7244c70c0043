"""Parts of n-gram sets by which similar sets find each other."""

import numpy as np
import pytest

from courtside.llm import jaccard_join


def least_of(size, percent):
    """The fewest parts that the search asks of a set of ``size``."""
    return 1 + size * (100 - percent) // 100 // 16


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_share_parts(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), *range(60, 900, 40)] * 3:
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        differ = (100 - percent) * size // 100
        cut = int(rng.integers(differ + 1))  # so many are missing in one set, the rest in the other
        a, b = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[differ:]]))
        if len(a) and len(b) and not np.array_equal(a, b):
            shared = np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent))
            assert len(shared) >= max(least_of(len(a), percent), least_of(len(b), percent))


def test_sets_with_common_phrases_share_few_parts():
    """The rows to compare must not grow with the square of the texts that use the same phrases."""
    rng = np.random.default_rng(1)
    phrases = rng.integers(1 << 64, size=100, dtype=np.uint64)
    found = []
    for _ in range(200):
        own = np.sort(np.concatenate([rng.choice(phrases, 50, replace=False), rng.integers(1 << 64, size=250, dtype=np.uint64)]))
        found.append(jaccard_join.signatures(own, 85))
    _, counts = np.unique(np.concatenate(found), return_counts=True)
    assert counts[counts > 1].sum() < 0.1 * counts.sum()


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_share_their_bound(percent):
    rng = np.random.default_rng(percent + 1)
    for size in [*range(1, 60), *range(60, 900, 40)] * 3:
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        differ = (100 - percent) * size // 100
        cut = int(rng.integers(differ + 1))
        a, b = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[differ:]]))
        if len(a) and len(b) and not np.array_equal(a, b):
            shared = np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent))
            assert len(shared) >= max(jaccard_join.least_shared(a, percent), jaccard_join.least_shared(b, percent))


def test_single_parts_form_no_cluster(spark):
    """Else most documents of a large table end in one cluster, whose members are all compared."""
    crowd = jaccard_join.CROWD + 5
    held = {k: [k, k + 1] for k in range(100)}  # part: members, a chain
    held |= {200 + k: [300, 301] for k in range(3)}  # as many as similar ones have
    held |= {400 + k: list(range(500, 500 + crowd)) for k in range(3)}
    held |= {600: list(range(700, 700 + crowd))}
    held |= {800: [900, 901], 801: [900, 901], 802: [900, 901, *range(1000, 1000 + crowd)]}  # few and frequent parts
    rows = [(part, member, 3, len(members), min(members)) for part, members in held.items() for member in members]
    links = jaccard_join._candidates(spark.createDataFrame(rows, "part long, member long, bound int, n_part long, _first long"))
    found = {tuple(sorted(r)) for r in links.collect() if r[0] != r[1]}
    assert found == {(300, 301), (900, 901)} | {(500, k) for k in range(501, 500 + crowd)}
