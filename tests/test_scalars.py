"""Hand-computed cases of the Column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from courtside.functions import scalars as S


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_height_inches(spark):
    got = one(spark, S.height_inches("t"), [("6-8",), ("6-8-1",), ("6",), ("-",), (None,),
                                            ("x-3",), ("5-11",)], "t string")
    assert got == [80, 80, None, None, None, None, 71]


def test_parse_birth_date(spark):
    got = one(spark, S.parse_birth_date("t"),
              [("Mar 5, 1990",), ("Feb 30, 1990",), ("mar 05, 1990",), ("-",), (None,),
               ("1990-03-05",), ("Dec 31, 1999",)], "t string")
    assert got == [dt.date(1990, 3, 5), None, dt.date(1990, 3, 5), None, None, None,
                   dt.date(1999, 12, 31)]


def test_birth_from_draft(spark):
    got = one(spark, S.birth_from_draft("t"),
              [("2009 Rnd 1 Pick 7",), ("2009 Undrafted",), ("Undrafted",), (None,),
               ("2009 pick",)], "t string")
    assert got == [dt.date(1989, 1, 1), dt.date(1987, 1, 1), None, None, dt.date(1987, 1, 1)]


def test_birth_from_age(spark):
    got = one(spark, S.birth_from_age("t", 2013), [("25",), ("-",), (None,), ("x",)],
              "t string")
    assert got == [dt.date(1987, 1, 1), None, None, None]


def test_safe_ratio(spark):
    got = one(spark, S.safe_ratio("a", "b"), [(3.0, 6.0), (0.0, 0.0), (None, 6.0), (1.0, None)],
              "a double, b double")
    assert got == [0.5, 0.0, 0.0, 0.0]


def test_impute_weight_and_export_rounding(spark):
    df = spark.createDataFrame([(None, 75), (180.0, 75), (None, None)], "w double, h int")
    rows = df.select(S.impute_weight("w", "h").alias("w")).select(
        "w", F.bround("w", 0).cast("bigint").alias("e")).collect()
    assert [(r.w, r.e) for r in rows] == [(202.5, 202), (180.0, 180), (None, None)]


def test_clamp_rating(spark):
    got = one(spark, S.clamp_rating("x"), [(2.5,), (3.5,), (-3.0,), (100.6,), (None,)],
              "x double")
    assert got == [2, 4, 0, 100, None]


def test_birth_location_and_college(spark):
    df = spark.createDataFrame([("Lyon", "France", None), (None, "France", "State"),
                                ("Lyon", None, None), (None, None, None)],
                               "c string, n string, col string")
    rows = df.select(S.birth_location("c", "n"), S.college_or_blank("col")).collect()
    assert [tuple(r) for r in rows] == [("Lyon, France", ""), ("France", "State"),
                                        ("Lyon", ""), (None, "")]


def test_season_label_and_flag(spark):
    got = one(spark, S.season_label("y"), [(2021,), (2009,), (2000,)], "y int")
    assert got == ["2020-21", "2008-9", "1999-0"]
    got = one(spark, S.flag_url("i"), [("fr",), (None,)], "i string")
    assert got == ["https://flags.example.net/fr/shiny/64.png", None]


def test_id_from_href(spark):
    got = one(spark, S.id_from_href("h"), [("/player/A-B/Summary/123",), ("/player/x",),
                                           (None,)], "h string")
    assert got == [123, None, None]
