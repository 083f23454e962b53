"""Columns found in exports whose columns have moved."""

import pytest
from pyspark.sql import functions as F
from profitlake.schemas import PROFITABILITY_REPORT
from profitlake.sources import layouts


def test_values_are_counted_across_each_place(spark):
    # Made-up lines, some short, blank or NULL, with several kinds of blanks.
    lines = ["Cust Code", "Cust Code ", "Cust Code ", None, "", " \t ", "From here", "ab cd", "abcdef", " é🙂x\u00a0y", "a\tbc",
             "abcdefghijkl", "a\u3000\u2003bcd  ef", "abcdefg\x85h", "x"]
    places = {"price": range(2, 5), "cost": range(7, 10)}
    title, crossed = layouts.count_crossed(spark.createDataFrame([(x,) for x in lines], "line string"),
                                           PROFITABILITY_REPORT, places)
    data = [x for x in lines if x and x.strip() and not x.strip().startswith(PROFITABILITY_REPORT.banners)]
    assert title == "Cust Code "
    assert crossed == {place: sum(len(x[place - 2:place].strip()) == 2 for x in data)
                       for between in places.values() for place in between}


def test_exports_without_a_title_for_each_field_are_refused(spark):
    lines = spark.createDataFrame([("Cust Code  Customer Name",), ("A1         Made-up name",)], "line string")
    with pytest.raises(ValueError, match="2 column titles, not 12"):
        layouts.find_layout(lines)
    with pytest.raises(ValueError, match="0 column titles"):
        layouts.find_layout(lines.where(F.lit(False)))
