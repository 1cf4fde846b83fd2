"""Numbers of whole rows against numbers of single cells."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from heliomet.functions.parse import clean_number, parse_number, parse_numbers

# Made up for this test: numbers and broken cells as loggers write them.
CELLS = ["1", "-2.5", "+3.", ".5", "1e3", "-1.5E-2", "24,1", "1,2,3", "12-", "12-5", "-", "", " 7 ", "7\r", "7\n", "NAN", "NaN", "Infinity", "-inf", "1d", "2f",
         "0x1p3", "1 2", "1e", ".", "3333", "-5555", "2024-01-01 00:00:00", "1\x1f2", "é", "$1", None]


def test_numbers_of_a_row_are_those_of_its_cells(spark):
    places = [*range(len(CELLS), 0, -1), 1, 99, None]
    rows = spark.createDataFrame([(1, CELLS, places), (2, CELLS, []), (3, CELLS, None), (4, [""], [1, 1])], "id int, cells array<string>, places array<int>")
    for repair, one in ((False, parse_number), (True, clean_number)):
        alone = F.transform("places", lambda place: one(F.get("cells", place - 1)))
        for r in rows.select("id", parse_numbers(F.col("cells"), F.col("places"), repair).alias("got"), alone.alias("want")).collect():
            got = r.got and [None if math.isnan(n) else n for n in r.got]
            assert got == r.want, (r.id, repair)
