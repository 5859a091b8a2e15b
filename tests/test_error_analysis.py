"""Error-analysis queries add up to the held-out rows they describe."""

from tablelearn.plans import digits as D
from tablelearn.plans import house_price as H
from tablelearn.sources import tables


def test_price_error_by_neighborhood_covers_held_out_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    per = H.price_error_by_neighborhood(spark, d).collect()
    _, held = H.split_sales(tables.house_sales(spark, d))
    assert sum(r.held_out_rows for r in per) == held.count()
    assert all(r.rmse >= abs(r.mean_error) - 1e-6 for r in per)
    names = [r.Neighborhood for r in per]
    assert len(names) == len(set(names))


def test_digit_confusion_counts_every_held_out_row(spark, data_root):
    d = f"{data_root}/sf0.001"
    conf = D.digit_confusion(spark, d).collect()
    _, held = D.split_images(tables.digit_images(spark, d))
    assert sum(r.rows for r in conf) == held.count()
    pairs = [(r.label, r.predicted) for r in conf]
    assert len(pairs) == len(set(pairs))
