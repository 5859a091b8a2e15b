"""The workflows run by name."""

from tablelearn.__main__ import main
from tablelearn.sources.files import write_csv


def test_houses_from_parquet_and_csv_price_alike(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    source = f"{data_root}/sf0.001"
    for name in ("house_sales", "house_listings"):
        write_csv(spark.read.parquet(f"{source}/{name}.parquet"), f"{scratch}/{name}.csv")
    main(["houses", "--data", source, "--output", f"{scratch}/a"])
    main(["houses", "--data", scratch, "--format", "csv", "--many-files", "--output", f"{scratch}/b"])
    a, b = ({r.Id: float(r.SalePrice) for r in spark.read.csv(f"{scratch}/{x}/predictions", header=True).collect()} for x in "ab")
    assert a.keys() == b.keys() and len(a) > 0
    assert all(abs(a[k] - b[k]) < 1e-3 * abs(a[k]) + 1 for k in a)
