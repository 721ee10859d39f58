"""Profiles without a reference statement, checked against direct Python computations."""

from __future__ import annotations

from shiftpanel.operators import landing, profiling
from tests import builders


def general_format(code: float) -> str:
    """Shorter of fixed and exponent notation with up to 15 significant digits (fixed on ties)."""
    digits = f"{code:.0f}"
    significant = digits.rstrip("0") or "0"
    mantissa = significant[0] + ("." + significant[1:] if len(significant) > 1 else "")
    sci = f"{mantissa}e+{len(digits) - 1:02d}"
    return sci if len(sci) < len(digits) else digits


def test_naive_text_matches_direct_formatting(spark):
    # made-up numeric site codes with different numbers of trailing zeros
    values = [108001000000.0, 105001000001.0, 100000000000.0, 176001100000.0, 205839000000.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(profiling.naive_number_text("x")).collect()]
    assert got == [general_format(v) for v in values]
    assert got[0] == "1.08001e+11" and got[1] == "105001000001" and got[2] == "1e+11"


def test_dotted_codes_by_year(spark):
    rows = [
        {"file_name": "2019_n.dta", "sede_codigo_num": 108001000000.0, "sedealum_cantidad": 1.0},
        {"file_name": "2019_n.dta", "sede_codigo_num": 108001000000.0, "sedealum_cantidad": 1.0},
        {"file_name": "2019_n.dta", "sede_codigo_num": 105001000001.0, "sedealum_cantidad": 1.0},
        {"file_name": "2018_t.csv", "sede_codigo": "105001000001", "sedealum_cantidad": 1.0},
    ]
    out = profiling.dotted_codes_by_year(builders.enrolment(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(2019, 3, 2, 2, 1)]


def test_site_code_samples_keep_k_smallest(spark):
    rows = [{"file_name": "2014_a.csv", "sede_codigo": f"1050010000{n:02d}", "sedealum_cantidad": 1.0}
            for n in range(12, 0, -1)]
    rows.append({"file_name": "2014_a.csv", "sede_codigo": "1050010000" + "01", "sedealum_cantidad": 1.0})
    current = landing.current_enrolment(builders.enrolment(spark, rows))
    got = [(r.sede_codigo, r.orden) for r in profiling.site_code_samples(current, 3).orderBy("orden").collect()]
    assert got == [("105001000001", 1), ("105001000002", 2), ("105001000003", 3)]
