"""Both workflows on CSV files, and the digit workflow by name."""

import json

import pytest
from pyspark.sql import functions as F
from tablelearn.plans import digits
from tablelearn.sources import tables
from tablelearn.sources.files import read_digit_queries_csv, read_house_listings_csv, write_csv

FILES = {"houses": ("house_sales", "house_listings"), "digits": ("digit_images", "digit_queries")}


def _write(table, path):
    """As the source delivers it: NA for a missing number, an empty field for a missing text, other names in the header."""
    fields = [F.col(f.name) if f.dataType.simpleString() == "string" else F.coalesce(F.col(f.name).cast("string"), F.lit("NA"))
              for f in table.schema.fields]
    write_csv(table.select(*[c.alias(f"field {i}") for i, c in enumerate(fields)]), path)


def test_fields_that_cannot_be_read_lose_no_row(spark, scratch):
    """Made-up lines: broken numbers, quoted and missing texts, a short line."""
    names = [f"f{i}" for i in range(80)]
    line = lambda key, zone, frontage: ",".join([str(key), "20", zone, frontage, *["NA"] * 76])
    rows = [",".join(names), line(1, "NA", "NA"), line(2, "", "12O0"), line(3, '""', "70.5"), line(4, '"a,b"', ""), "5,20"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/broken")
    found = {r.Id: (r.MSZoning, r.LotFrontage) for r in read_house_listings_csv(spark, f"{scratch}/broken").collect()}
    assert found == {1: ("NA", None), 2: (None, None), 3: (None, 70.5), 4: ("a,b", None), 5: (None, None)}
    spark.createDataFrame([("x",), ("7," + ",".join(["NA"] * 784),)], "value string").coalesce(1).write.text(f"{scratch}/images")
    only = read_digit_queries_csv(spark, f"{scratch}/images").first()
    assert only.ImageId == 7 and set(only[1:]) == {None}
