"""Calibration fits, bridging and averaging on hand-computed cohorts."""

import random

import pytest
from pyspark.sql import functions as F

from courtside import model
from courtside.operators import calibration as C
from courtside.operators import scoring as SC

# cohort -> (first player id, OVR values); every skill rating equals the OVR.
COHORTS = {
    ("NBA", 2011): (1, [40, 50, 60, 70]),
    ("Euro", 2012): (1, [60, 50, 65, 55]),
    ("DLeague", 2011): (1, [50, 70, 90, 110, 30, 40, 50, 60]),
    ("Remote", 2012): (5, [20, 40, 60, 80]),
    ("Tiny", 2012): (1, [10, 20, 30]),
    ("Flat", 2012): (1, [50, 50, 50, 50]),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    sid = 0
    for (comp, season), (first, values) in COHORTS.items():
        for i, v in enumerate(values):
            sid += 1
            rows.append((sid, comp, season, first + i, 70.0) + (float(v),) * 14)
    schema = ("stat_id long, competition string, season int, player_id long, r_hgt double, "
              + ", ".join(f"r_{r} double" for r in model.SKILL_RATINGS))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def per36(spark):
    return spark.createDataFrame([("NBA", 2011), ("NBA", 2015), ("DLeague", 2011)],
                                 "competition string, season int")


def fits_by_cohort(df):
    return {(r.competition, r.season): r for r in df.collect()}


def test_overall_equals_rating(raw):
    got = {r.ovr for r in SC.overall_scores(raw).collect()}
    assert got == {float(v) for _, vs in COHORTS.values() for v in vs}


def test_direct_and_bridged_fits(raw, per36):
    fits = fits_by_cohort(C.calibration_fits(SC.overall_scores(raw), per36))
    assert (fits[("NBA", 2011)].slope, fits[("NBA", 2011)].intercept) == (1.0, 0.0)
    assert fits[("Euro", 2012)].slope == pytest.approx(2.0)
    assert fits[("Euro", 2012)].intercept == pytest.approx(-60.0)
    assert fits[("DLeague", 2011)].slope == pytest.approx(0.5)
    assert fits[("DLeague", 2011)].intercept == pytest.approx(15.0)
    remote = fits[("Remote", 2012)]
    assert remote.bridged and remote.slope == pytest.approx(0.25)
    assert remote.intercept == pytest.approx(25.0)
    assert ("Tiny", 2012) not in fits
    flat = fits[("Flat", 2012)]
    assert flat.slope is None and flat.intercept is None and not flat.bridged


def test_flat_cohort_blocks_bridge(spark, raw, per36):
    # Flat 2012 also overlaps the DLeague anchor, but its NULL direct fit wins.
    fits = C.calibration_fits(SC.overall_scores(raw), per36)
    assert fits.where("competition = 'Flat'").count() == 1


def test_adjusted_ratings(raw, per36):
    fits = C.calibration_fits(SC.overall_scores(raw), per36)
    adj = {r.player_id: r for r in C.average_ratings(C.apply_calibration(raw, fits)).collect()}
    expected = [140 / 3, 140 / 3, 190 / 3, 190 / 3, 30, 35, 40, 45]
    for pid, value in enumerate(expected, start=1):
        for r in model.SKILL_RATINGS:
            assert getattr(adj[pid], "r_" + r) == pytest.approx(value)
        assert adj[pid].r_hgt == 70.0


def test_anchor_pairs_with_itself(raw, per36):
    pairs = C.overlap_pairs(SC.overall_scores(raw), C.anchor_seasons(per36, ("NBA",)))
    own = pairs.where("competition = 'NBA' AND season = 2011")
    assert own.count() == 4
    assert own.where(F.col("x_ovr") != F.col("y_ovr")).count() == 0


def test_anchor_season_is_earliest_stored(spark, per36):
    got = {r.competition: r.anchor_season for r in C.anchor_seasons(per36).collect()}
    assert got == {"NBA": 2011, "DLeague": 2011}


def test_holdout_errors_equal_separate_fits(spark):
    rng, pairs = random.Random(7), []
    for cohort in ("A", "B", "C", "NBA"):
        for player in range({"A": 12, "B": 4, "C": 5, "NBA": 6}[cohort]):
            for _ in range(rng.choice([1, 1, 2])):
                x = 50.0 if cohort == "C" and player else rng.choice([None, *map(float, range(30, 60))])
                pairs.append(("NBA", cohort, 2019, 2019, player, x, rng.uniform(30, 70)))
    got = {r.competition: r for r in C.holdout_errors(spark.createDataFrame(
        pairs, "anchor_competition string, competition string, season int, anchor_season int, player_id long, x_ovr double, y_ovr double")).collect()}
    for cohort in ("A", "B", "C", "NBA"):
        own, tested = [p[4:] for p in pairs if p[1] == cohort and p[5] is not None and cohort != "NBA"], []
        for player, x, y in own:
            others = [p for p in own if p[0] != player]
            xs, ys = [p[1] for p in others], [p[2] for p in others]
            if len(others) > 3 and min(xs) != max(xs):
                slope = (sum(ys) / len(ys) - min(ys)) / (sum(xs) / len(xs) - min(xs))
                tested.append((player, abs(min(ys) + slope * (x - min(xs)) - y), abs(x - y)))
        assert (cohort in got) == bool(tested)
        if tested:
            r = got[cohort]
            assert (r.players, r.pairs) == (len({t[0] for t in tested}), len(tested))
            assert abs(r.error - sum(t[1] for t in tested) / len(tested)) < 1e-9
            assert abs(r.error_uncalibrated - sum(t[2] for t in tested) / len(tested)) < 1e-9
    assert "A" in got and "NBA" not in got


def test_bridge_in_rounds_equals_a_loop(spark):
    """A made-up chain of cohorts, each sharing players with the next."""
    rng, lines = random.Random(3), []
    cohorts = [("NBA", 1), ("B", 1), ("C", 1), ("D", 1), ("A", 1), ("A", 2), ("Z", 9)]
    for n, cohort in enumerate(cohorts):
        players = range(500, 506) if cohort == ("Z", 9) else range(n * 5, n * 5 + 12)
        lines += [(len(lines) + k, *cohort, p, float(rng.randint(30, 70))) for k, p in enumerate(players)]
    placed = {("NBA", 1): (1.0, 0.0)}
    left, want, number = set(cohorts[1:]), {}, 0
    scores = {c: {ln[3]: ln[4] for ln in lines if ln[1:3] == c} for c in cohorts}
    while True:
        number, new = number + 1, {}
        for cohort in left:
            fits = []
            for anchor, (slope, intercept) in placed.items():
                shared = scores[cohort].keys() & scores[anchor].keys()
                x, y = [scores[cohort][p] for p in shared], [scores[anchor][p] for p in shared]
                if len(shared) >= 4 and min(x) != max(x):
                    own = (sum(y) / len(y) - min(y)) / (sum(x) / len(x) - min(x))
                    fits.append((-len(shared), *anchor, slope * own, slope * (min(y) - own * min(x)) + intercept))
            if fits:
                new[cohort] = min(fits)
        if not new:
            break
        for cohort, fit in new.items():
            placed[cohort], want[cohort] = fit[3:], (number, *fit[1:])
        left -= new.keys()
    overall = spark.createDataFrame(lines, "stat_id long, competition string, season int, player_id long, ovr double")
    fits = spark.createDataFrame([("NBA", 1, 1.0, 0.0)], "competition string, season int, slope double, intercept double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in C.bridge_in_rounds(overall, fits).collect()}
    assert got.keys() == set(cohorts[1:]) and got[("Z", 9)] == (None,) * 5 and number > 3
    for cohort, fit in want.items():
        assert got[cohort][:3] == fit[:3] and got[cohort][3:] == pytest.approx(fit[3:])
