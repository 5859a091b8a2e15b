"""CSV sources and sinks: declared schemas, position binding, single-file export.

The CSV text below is made up for the test.
"""

import glob
import os

from tablelearn.sources.files import read_csv, read_digit_images_csv, write_csv
from tablelearn.sources.schemas import pixel_columns


def test_csv_binds_by_position_and_keeps_na_text(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write("WRONG,names,here\n1,NA,NA\n2,,x\n3,4.5,\n")
    df = read_csv(spark, path, "Id BIGINT, area FLOAT, zone STRING")
    rows = [tuple(r) for r in df.orderBy("Id").collect()]
    assert rows == [(1, None, "NA"), (2, None, "x"), (3, 4.5, None)]


def test_wide_digit_csv_keeps_pixel_order(spark, scratch):
    path = f"{scratch}/digits.csv"
    header = ",".join(["label"] + pixel_columns())
    values = ",".join(["7"] + [str(i % 256) for i in range(784)])
    with open(path, "w") as fh:
        fh.write(header + "\n" + values + "\n")
    row = read_digit_images_csv(spark, path).first()
    assert row.label == 7.0 and row.pixel9 == 9 and row.pixel10 == 10 and row.pixel783 == 783 % 256


def test_single_file_export_replaces_folder(spark, scratch):
    folder = f"{scratch}/out"
    spark.range(5).write.csv(folder)
    df = spark.range(100).selectExpr("id AS Id", "id * 2.5 AS SalePrice").repartition(4)
    write_csv(df, folder, single_file=True)
    files = [f for f in glob.glob(f"{folder}/*") if not os.path.basename(f).startswith(("_", "."))]
    assert len(files) == 1
    back = read_csv(spark, folder, "Id BIGINT, SalePrice DOUBLE")
    assert sorted(tuple(r) for r in back.collect()) == [(i, i * 2.5) for i in range(100)]
