"""Jobs that write tables replace their output and never touch their input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.plans import league, players, ratings
from courtside.sources import sinks


def test_raw_ratings_are_replaced_not_appended(spark, small):
    out = tempfile.mkdtemp(prefix="store-")
    first = ratings.compute_raw_ratings(spark, small, out).count()
    again = ratings.compute_raw_ratings(spark, small, out).count()
    assert first == again == ratings.raw_ratings(spark, small).count()
    assert spark.read.parquet(os.path.join(out, "raw_ratings.parquet")).count() == first


def test_repairs_and_dimensions_write_beside_the_input(spark, small):
    out = tempfile.mkdtemp(prefix="store-")
    before = sorted(os.listdir(small))
    repaired = players.repair_players(spark, small, out)
    teams = league.load_national_teams(spark, small, out)
    positions = league.load_positions(spark, small, out)
    assert sorted(os.listdir(small)) == before
    assert repaired.count() <= spark.read.parquet(f"{small}/players.parquet").count()
    assert sorted(os.listdir(out)) == ["players_repaired.parquet", "position.parquet",
                                       "team.parquet"]
    assert teams.count() == teams.select("name").distinct().count()
    assert positions.count() == positions.select("pos").distinct().count()


def test_failed_replacement_keeps_the_old_table(spark, tmp_path):
    sinks.replace_table(spark.range(5), str(tmp_path), "t")
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")),
                            str(tmp_path), "t")
    assert spark.read.parquet(f"{tmp_path}/t.parquet").count() == 5
    # The new version may be made from the old one.
    assert sinks.replace_table(spark.read.parquet(f"{tmp_path}/t.parquet").where("id > 1"), str(tmp_path), "t").count() == 3
