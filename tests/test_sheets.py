"""Sheet loaders: first sheet row wins, CSV input, and weight-sheet validation."""

import os
import tempfile

import pytest

from courtside import model
from courtside.sources import tables


def test_positions_from_csv_first_row_wins(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = os.path.join(folder, "positions.csv")
    with open(path, "w") as f:
        f.write("sheet_row,pos,pos_value\n3,SG,2.0\n1,PG,1.0\n6,SG,4.3\n2,G,1.5\n")
    got = {r.pos: r.pos_value for r in tables.load_dimension(spark, path, "positions").collect()}
    assert got == {"PG": 1.0, "G": 1.5, "SG": 2.0}


def test_teams_keep_the_whole_first_row(spark):
    sheet = spark.createDataFrame([(2, "Peru", "PER", "pe", 5), (1, "Peru", "PRU", None, None)],
                                  "sheet_row int, name string, iso3 string, iso2 string, rank int")
    got = tables.load_teams(sheet).collect()
    assert [tuple(r) for r in got] == [("Peru", "PRU", None, None)]


def weight_rows(attrs, null_at=None):
    rows = []
    for i, a in enumerate(attrs):
        values = [float(i + r) for r in range(len(model.RATINGS))]
        if null_at == a:
            values[0] = None
        rows.append((a, *values))
    return rows


def sheet(spark, rows):
    schema = "attr string, " + ", ".join(f"{r} double" for r in model.RATINGS)
    return spark.createDataFrame(rows, schema)


def test_valid_weight_sheet(spark):
    attrs = [model.CONSTANT, *model.FEATURES]
    w = tables.load_coefficients(sheet(spark, weight_rows(attrs)))
    assert len(w) == 42 and w["minutes"]["stre"] == 2.0
    assert tables.rating_weights_long(spark, sheet(spark, weight_rows(attrs))).count() == 630


@pytest.mark.parametrize("change", ["missing", "extra", "repeated", "null"])
def test_invalid_weight_sheets_fail(spark, change):
    attrs = [model.CONSTANT, *model.FEATURES]
    null_at = None
    if change == "missing":
        attrs = attrs[:-1]
    elif change == "extra":
        attrs = attrs + ["shoe_size"]
    elif change == "repeated":
        attrs = attrs + ["age"]
    else:
        null_at = "age"
    with pytest.raises(ValueError):
        tables.load_coefficients(sheet(spark, weight_rows(attrs, null_at)))
