"""The settled player table against a plain loop over its tables."""

import random

import pytest

from courtside import model
from courtside.plans import settled
from courtside.plans.store import Store

NATIONS = ["Spain", "France", model.TERRITORY, model.PARENT_NATION]
INCOMING = "place long, source_rank int, table_no int, page_id long, row_no int, kind string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in model.PLAYERS)


def repair(held):
    """Players after the repairs that follow each table."""
    out = {}
    for key, p in held.items():
        n1, n2, tag = p["nationality"], p["nationality2"], p["national_team"]
        if None not in (n1, n2, tag) and tag not in (n1, n2):
            continue
        if {n1, n2} == {model.TERRITORY, model.PARENT_NATION}:
            n1, n2 = model.TERRITORY, None
        if tag and n1 == model.TERRITORY and n2 is None:
            tag = model.TERRITORY
        out[key] = p | {"nationality": n1, "nationality2": n2, "national_team": tag}
    return out


def replay(stored, tables, incoming):
    """One table after the other."""
    held = {p["player_id"]: p for p in stored}
    for place, kind in sorted(tables):
        rows = sorted((r for r in incoming if r["place"] == place), key=lambda r: r["row_no"])
        votes = [n for r in rows for n in (r["nationality"], r["nationality2"]) if n]
        label = min(sorted(set(votes)), key=lambda n: -votes.count(n), default=None) if kind == "national" else None
        if any(p["national_team"] == label for p in held.values()):
            label = None
        for r in rows:
            if r["player_id"] is not None:
                held.setdefault(r["player_id"], {c: r[c] for c in model.PLAYER_COLS} | {"national_team": label})
        held = repair(held)
    return {tuple((p | {"pos": model.POSITION_RECODES.get(p["pos"], p["pos"])}).values()) for p in held.values()}


def made_up(seed):
    """Stored players and roster tables that clash in ids, tags and nationalities."""
    rng = random.Random(seed)

    def player(key):
        row = dict.fromkeys(model.PLAYER_COLS) | {"player_id": key, "name": f"n{rng.random()}", "pos": rng.choice(["G-F", "C", None])}
        return row | {"nationality": rng.choice([*NATIONS, None]), "nationality2": rng.choice([*NATIONS, None, None, None])}

    stored = [player(k) | {"national_team": rng.choice([*NATIONS, None, None, None, None])} for k in range(6)]
    tables, incoming = [], []
    for n in range(14):
        rank, table, kind = (1, n, "national") if n < 10 else (n, 0, "nba")
        if n == 0 and seed % 2:
            continue
        place = (rank << 32) + table
        tables.append((place, kind, rank, table, rank))
        for row in range(rng.randrange(6)):
            incoming.append(player(rng.choice([*range(30), None])) | {
                "place": place, "source_rank": rank, "table_no": table, "page_id": rank, "row_no": row, "kind": kind})
    return stored, tables, incoming


@pytest.mark.parametrize("seed", range(4))
def test_settle_equals_replay(spark, seed):
    stored, tables, incoming = made_up(seed)
    names = [f.split()[0] for f in INCOMING.split(", ")]
    got = settled.settle(
        spark.createDataFrame([tuple(p[c] for c in model.PLAYER_COLS) for p in stored], model.PLAYERS),
        spark.createDataFrame(tables, "place long, kind string, source_rank int, table_no int, page_id long"),
        spark.createDataFrame([tuple(r[c] for c in names) for r in incoming], INCOMING).drop("kind"))
    assert {tuple(r) for r in got.collect()} == replay(stored, [t[:2] for t in tables], incoming)


def test_stored_tables(spark, small, tmp_path):
    """The job on a stored crawl equals the replay of its parsed tables."""
    store = Store(spark, small)
    tables, incoming = settled.roster_tables(store, 2021)
    stored = [r.asDict() for r in store.players.collect()]
    want = replay(stored, [(r.place, r.kind) for r in tables.collect()], [r.asDict() for r in incoming.collect()])
    got = settled.settled_players(spark, small, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == want and len(want) > len(stored)
    assert Store(spark, str(tmp_path)).players.count() == len(want)
