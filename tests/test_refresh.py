"""One store from pages to league file, reloads, and the yearly series."""

import json

from pyspark.sql import functions as F

from courtside import model
from courtside.plans import league, ratings, rosters, yearly
from courtside.plans.store import ADD, WHOLE, Store, open_home
from courtside.sources import crawl as CR


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ledger_switches_only_when_all_is_written(spark, small, tmp_path):
    home = open_home(spark, small, str(tmp_path))
    before = home.players.count()
    broken = home.players.withColumn("name", F.raise_error(F.lit("stopped")))
    try:
        home.change({"misc_lines": (WHOLE, home.misc.limit(1)), "players": (WHOLE, broken)})
    except Exception:
        pass
    after = Store(spark, str(tmp_path))
    assert after.players.count() == before and after.misc.count() == home.misc.count() > 1
    after = after.change({"players": (WHOLE, home.players.limit(3))}).change({"players": (ADD, home.players.limit(2))})
    assert after.players.count() == 5


def test_yearly_series(spark, data_dir, tmp_path):
    """Each year equals a run over that year's lines alone."""
    root, out = f"{data_dir}/sf0.01", tmp_path / "series"
    series = yearly.yearly_league_series(spark, root, str(out))
    store = Store(spark, root)
    options = CR.extract_options(store.crawl, navigation_only=True)
    years = sorted(r.year for r in yearly.export_years(store.per36).collect())
    assert {r.year for r in series.select("year").distinct().collect()} <= set(years)
    for year in (years[2], years[-1]):
        event = CR.latest_edition(options, year).first()
        lines = ((F.col("competition").isin("NBA", "DLeague") & F.col("season").isin(year - 2, year - 1))
                 | (~F.col("competition").isin("NBA", "DLeague", "World-Cup", "Olympic-Games") & (F.col("season") == year - 1)))
        if event:
            lines |= (F.col("competition") == event.event) & (F.col("season") == event.year)
        alone = open_home(spark, root, str(tmp_path / str(year)))
        alone.change({t: (WHOLE, store.table(t).where(lines)) for t in model.FAMILY_TABLES.values()})
        want = rosters.national_rosters(spark, str(tmp_path / str(year)))
        got = series.where(F.col("year") == year)

        def rounded(df):
            return rows(df.select("player_id", "squad", "squad_rank", F.round("ovr", 6)))
        assert rounded(got) == rounded(want)
    for year in {r.year for r in series.select("year").distinct().collect()}:
        text = spark.read.text(f"{out}/{year - 1}-{year % 100}.json", wholetext=True).first()[0]
        assert json.loads(text)["startingSeason"] == year
