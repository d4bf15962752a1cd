"""Edges of request payloads, responses and CSV tables. All rows are made up."""
import json

import pytest
from mixrank.sources.tables import read_csv, write_table


def test_csv_keeps_text_as_it_is(spark, scratch):
    rows = [(1, " padded "), (2, ""), (3, None), (4, 'quote " and, comma'), (5, "two\nlines"), (6, "back\\slash")]
    frame = spark.createDataFrame(rows, "id int, text string")
    write_table(frame, f"{scratch}/t", fmt="csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/t", frame.schema).collect())) == rows
