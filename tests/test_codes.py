"""Column helpers: code text, padding, trimming, rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftpanel.functions import codes


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()[0]


def test_number_to_code_writes_whole_digits(spark):
    assert one(spark, codes.number_to_code, 108001000000.0, "double") == "108001000000"
    assert one(spark, codes.number_to_code, None, "double") is None


def test_embedded_municipality_of_numeric_code(spark):
    text = one(spark, codes.number_to_code, 108001000000.0, "double")
    assert text[1:6] == "08001"


def test_pad_never_cuts(spark):
    assert one(spark, codes.pad_code, "5001") == "05001"
    assert one(spark, codes.pad_code, "123456") == "123456"


def test_trim_strips_unicode_white_space(spark):
    assert one(spark, codes.trim_unicode, " \t 05001  ") == "05001"
    assert one(spark, codes.clean_code, " \t  ") is None
    assert one(spark, codes.clean_code, "") is None


def test_file_year_needs_four_digits(spark):
    assert one(spark, codes.file_year, "2016_matricula.csv") == 2016
    assert one(spark, codes.file_year, " 201_x.csv") is None
    assert one(spark, codes.file_year, "notas.csv") is None


def test_round_half_up_is_stable(spark):
    assert one(spark, lambda c: codes.round_half_up(c, 2), 0.285, "double") == 0.29
    assert one(spark, lambda c: codes.round_half_up(c, 2), 4.9949996, "double") == 4.99
    assert one(spark, lambda c: codes.round_half_up(c, 2), 4.996, "double") == 5.0
    assert one(spark, lambda c: codes.round_half_up(c, 0), 2.5, "double") == 3.0


def test_percent_of_zero_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 3.0)], "u double, t double")
    got = [r[0] for r in df.select(codes.percent("u", "t")).collect()]
    assert got == [None, 33.33]


def test_five_digits_rejects_trailing_newline(spark):
    assert one(spark, lambda c: codes.is_digits(c, 5), "05001") is True
    assert one(spark, lambda c: codes.is_digits(c, 5), "05001\n") is False
