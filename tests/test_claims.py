"""National-team claims settled by repetition, on made-up roster tables."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from courtside import model
from courtside.plans.players import resolve_claims

COLS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in model.PLAYERS.fields)


def player(pid, nat, tag=None):
    return (pid, f"P{pid}", "PG", 75, 200.0, None, None, nat, None, tag, None)


class Run:
    """Two national tables on one page whose modal nationality is Spain."""

    def __init__(self, spark, stored_rows):
        self.store = SimpleNamespace(players=spark.createDataFrame(stored_rows, COLS))
        self.labels = spark.createDataFrame(
            [(1, 0, 1, "Spain"), (1, 1, 1, "Spain")],
            "page_id long, table_no int, source_rank int, label string")
        table_rows = [(1, 0, i, 10 + i) for i in range(3)] + [(1, 1, i, 20 + i) for i in range(3)]
        self._rows = spark.createDataFrame(
            table_rows, "page_id long, table_no int, row_no int, player_id long")
        self.rows = self._rows

    def incoming(self, claims):
        tags = claims.where("claimed").select("page_id", "table_no", F.col("label").alias("_t"))
        r = self._rows.join(tags, ["page_id", "table_no"], "left")
        return r.select(
            F.lit(1).alias("source_rank"), "page_id", "table_no", "row_no", "player_id",
            F.concat(F.lit("P"), F.col("player_id").cast("string")).alias("name"),
            F.lit("PG").alias("pos"), F.lit(75).alias("height"), F.lit(200.0).alias("weight"),
            F.lit(None).cast("string").alias("birth_city"),
            F.lit(None).cast("date").alias("birth_date"),
            F.lit("Spain").alias("nationality"), F.lit(None).cast("string").alias("nationality2"),
            F.col("_t").alias("national_team"), F.lit(None).cast("string").alias("college"))


def claimed(spark, stored):
    got = resolve_claims(Run(spark, stored)).collect()
    return {r.table_no: r.claimed for r in got}


def test_second_table_loads_untagged(spark):
    assert claimed(spark, [player(1, "France")]) == {0: True, 1: False}


def test_second_table_is_tagged_when_the_first_tags_nobody(spark):
    # Every player of the first table is already stored untagged, so its
    # claim leaves no player with the tag and the second table claims it.
    stored = [player(10, "Spain"), player(11, "Spain"), player(12, "Spain")]
    assert claimed(spark, stored) == {0: False, 1: True}


def test_a_stored_tag_blocks_every_claim(spark):
    stored = [player(1, "Spain", tag="Spain")]
    assert claimed(spark, stored) == {0: False, 1: False}


class TerritoryRun(Run):
    """Table 0 is labelled United States and holds a US/PR dual national; table 1
    is labelled Puerto Rico."""

    def __init__(self, spark):
        super().__init__(spark, [player(1, "France")])
        self.labels = self.labels.sparkSession.createDataFrame(
            [(1, 0, 1, "United States"), (1, 1, 1, "Puerto Rico")],
            "page_id long, table_no int, source_rank int, label string")

    def incoming(self, claims):
        rows = super().incoming(claims)
        nat = F.when(F.col("table_no") == 0, F.lit("United States")).otherwise(F.lit("Puerto Rico"))
        nat2 = F.when((F.col("table_no") == 0) & (F.col("player_id") == 10),
                      F.lit("Puerto Rico")).otherwise(F.lit(None).cast("string"))
        return rows.withColumn("nationality", nat).withColumn("nationality2", nat2)


def test_territory_retag_blocks_a_later_claim(spark):
    got = {r.table_no: r.claimed for r in resolve_claims(TerritoryRun(spark)).collect()}
    assert got == {0: True, 1: False}
