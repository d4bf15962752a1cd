"""Medians by counting against those of numpy."""
import numpy as np
import pytest

from mixrank.operators import cleaning, medians
from mixrank.sources.tables import read_table


def test_medians_by_counting(spark):
    rng = np.random.default_rng(2)
    heavy = np.exp(rng.normal(0, 12, 2001))
    rows = [(float(heavy[i]), -float(heavy[i]) if i % 2 else None, i % 3, 7.0 if i < 1900 else float(i), None, i if i < 2 else None) for i in range(2001)]
    df = spark.createDataFrame(rows, "a double, b double, c int, d double, e double, f long")
    want = {c: np.median(v) if (v := [r[i] for r in rows if r[i] is not None]) else None for i, c in enumerate("abcdef")}
    assert medians.by_counting(df, tuple("abcdef")) == want == medians.medians(df, tuple("abcdef"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_values_are_the_same_for_large_catalogs(spark, data_root, folder, monkeypatch):
    products = read_table(spark, f"{data_root}/{folder}", "products")
    small = cleaning.fit_fill_values(products)
    monkeypatch.setattr(medians, "ONE_TASK_ROWS", 0)
    assert cleaning.fit_fill_values(products) == small
