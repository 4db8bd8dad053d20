"""Column functions on odd inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from weir.functions.dates import date_range, parse_ymd
from weir.functions.numbers import fingerprint, int_div, pad_repeat, percent_text, ratio_half_up
from weir.functions.text import is_unsigned_int, split_dropping_trailing, strip_line_end


def test_parse_ymd(spark):
    texts = ["2025-3-7", "2025-03-07", "2025-02-30", "n/a", "", None, " 2025-03-07", "2025-003-07", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ymd("t")).collect()]
    d = dt.date
    assert got == [d(2025, 3, 7), d(2025, 3, 7), None, None, None, None, None, None, d(2024, 2, 29)]


def test_date_range_edges(spark):
    df = spark.createDataFrame([(dt.date(2018, 2, 25), dt.date(2018, 3, 5)), (dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
                                (dt.date(2020, 1, 2), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1))], "s date, e date")
    got = [r[0] for r in df.select(date_range("s", "e")).collect()]
    assert len(got[0]) == 9 and got[1] == [dt.date(2020, 1, 1)] and got[2] == [] and got[3] is None


def test_half_up_rounding(spark):
    rows = [(1, 8), (1, 3), (2, 3), (0, 5), (1, 16), (-1, 8), (5, 0), (10**17, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), Decimal("0.06"), Decimal("-0.13"), None,
                   Decimal("33333333333333333.33")]
    pct = [r[0] for r in df.where("d > 0 and n >= 0").select(percent_text("n", "d")).collect()]
    assert pct == ["12.5%", "33.3%", "66.7%", "0.0%", "6.3%", "3333333333333333333.3%"]


def test_int_div_is_exact_for_large_values(spark):
    df = spark.createDataFrame([(10**18 + 7, 3), (7, 7), (0, 5)], "a long, b long")
    assert [int(r[0]) for r in df.select(int_div("a", "b")).collect()] == [(10**18 + 7) // 3, 1, 0]


def test_split_with_special_separator_and_line_ends(spark):
    df = spark.createDataFrame([("a|b||",), ("|",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(split_dropping_trailing("v", "|")).collect()]
    assert got == [["a", "b"], [], [""], None]
    ends = spark.createDataFrame([("1\t2\t \r",), ("x\t\t",)], "v string")
    assert [r[0] for r in ends.select(strip_line_end("v")).collect()] == ["1\t2", "x"]


def test_unsigned_integers(spark):
    vals = ["007", "-1", "18446744073709551615", "", "12a", "9223372036854775807"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(is_unsigned_int("v")).collect()] == [True, False, False, False, False, True]


def test_pad_and_fingerprint(spark):
    df = spark.createDataFrame([(7, "a", None), (123456789, "a", 1)], "id long, k string, n int")
    assert [r[0] for r in df.select(pad_repeat("id", 4, "ab")).collect()] == ["ababab7", "123456789"]
    fps = [r[0] for r in df.select(fingerprint("k", "n")).collect()]
    assert fps[0] != fps[1] and all(isinstance(x, int) for x in fps)
