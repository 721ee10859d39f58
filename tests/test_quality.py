"""Input rules on small made-up inputs: each rule fires on its fault and stays silent otherwise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftpanel.operators import quality
from tests import builders

SITE = "105001000001"


def rules(spark, enrol_rows, dir_rows, pairs=(("94663", "94343"),), listed=("94343", "05001")):
    found = quality.violations(
        builders.enrolment(spark, enrol_rows),
        builders.directory(spark, dir_rows),
        builders.crosswalk(spark, list(pairs)),
        builders.codes(spark, list(listed)),
    )
    return {(r.regla, r.file_name): r.n for r in found.collect()}


GOOD_ENROL = [{"file_name": "2014_a.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0}]
GOOD_DIR = [{"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "5001"}]


def test_clean_inputs_pass(spark):
    assert rules(spark, GOOD_ENROL, GOOD_DIR) == {}


def test_enrolment_rules(spark):
    enrol = GOOD_ENROL + [
        {"file_name": "2014_a.csv", "sede_codigo": "1050010", "sedealum_cantidad": 1.0},
        {"file_name": "2014_a.csv", "sede_codigo": None, "sedealum_cantidad": 1.0},
        {"file_name": "2014_a.csv", "sede_codigo": SITE, "periodo_anio": 2013, "sedealum_cantidad": 1.0},
        {"file_name": "notas.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0},
        {"file_name": "2015_b.csv", "sede_codigo": SITE},
    ]
    got = rules(spark, enrol, GOOD_DIR + [{"file_name": "2015_d.csv", "sede_codigo": SITE,
                                           "codigointernomuni": "05001"}])
    assert got == {
        ("enrolment_codigo", "2014_a.csv"): 2,
        ("enrolment_anio", "2014_a.csv"): 1,
        ("enrolment_sin_anio", "notas.csv"): 1,
        ("enrolment_sin_matricula", "2015_b.csv"): 1,
    }


def test_null_year_fails_enrolment_but_not_directory(spark):
    enrol = [{"file_name": "2014_a.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0}]
    dirs = [{"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "05001", "periodo_anio": None}]
    built = builders.enrolment(spark, enrol).withColumn("periodo_anio", F.lit(None).cast("int"))
    found = quality.violations(built, builders.directory(spark, dirs), builders.crosswalk(spark, []),
                               builders.codes(spark, ["05001"]))
    got = {(r.regla, r.file_name): r.n for r in found.collect()}
    assert got == {("enrolment_anio", "2014_a.csv"): 1}


def test_directory_rules(spark):
    dirs = [
        {"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "123456"},
        {"file_name": "2014_d.csv", "sede_codigo": SITE + " ", "codigointernomuni": "05001"},
        {"file_name": "2014_d.csv", "sede_codigo": "105001000009", "codigointernomuni": "05001",
         "periodo_anio": 2013},
        {"file_name": "2017_d.csv", "sede_codigo": SITE, "codigointernomuni": "x"},
    ]
    got = rules(spark, GOOD_ENROL, dirs)
    assert got == {
        ("caratula_codigo", "2014_d.csv"): 1,
        ("caratula_repetida", "2014_d.csv"): 1,
        ("caratula_anio", "2014_d.csv"): 1,
    }


def test_missing_directory_and_crosswalk_rules(spark):
    got = rules(spark, GOOD_ENROL, [], pairs=(("94663", "94343"), ("94663", "99999")), listed=("94343",))
    assert got == {
        ("caratula_faltante", "2014_a.csv"): 1,
        ("equivalencia_repetida", None): 1,
        ("equivalencia_destino", None): 1,
    }


def test_raise_lists_every_failure(spark):
    found = quality.violations(
        builders.enrolment(spark, [{"file_name": "notas.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0}]),
        builders.directory(spark, GOOD_DIR),
        builders.crosswalk(spark, [("1", "2"), ("1", "3")]),
        builders.codes(spark, ["05001"]),
    )
    with pytest.raises(quality.QualityError) as err:
        quality.raise_if_any(found)
    assert len(err.value.failures) == 3


def test_every_unknown_code_is_reported(spark):
    from shiftpanel.plans import evaluation

    evaluation.check_codes(spark.createDataFrame([], "cod_mpio string"))
    many = spark.range(60).select(F.format_string("%05d", "id").alias("cod_mpio"))
    with pytest.raises(evaluation.UnknownCodeError, match="^60 panel code") as err:
        evaluation.check_codes(many)
    assert spark.read.parquet(err.value.report).count() == 60


def test_year_checks_agree_on_files_without_a_year(spark):
    enrol = builders.enrolment(spark, [{"file_name": "notas.csv", "periodo_anio": 2014},
                                       {"file_name": "notas.csv", "periodo_anio": None}])
    row = quality.enrolment_year_check(enrol).first()
    assert (row.anio, row.filas, row.sin_anio, row.otro_anio, row.vigente) == (None, 2, 1, 1, False)
    listed = quality.directory_year_check(builders.directory(spark, [{"file_name": "notas.csv", "periodo_anio": 2014}]))
    assert (listed.first().filas_otro_anio, listed.first().ok) == (1, False)


def test_blank_municipality_counts_as_a_value(spark):
    rows = [{"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": m} for m in ("05001", "  ", None)]
    found = quality.directory_duplicate_sites(builders.directory(spark, rows)).first()
    assert (found.veces, found.municipios) == (3, 2)


def test_rules_of_one_table_keep_only_positive_counts(spark):
    table = spark.createDataFrame(
        [("a.csv", 2, 0), ("b.csv", 0, None), ("c.csv", None, 3)], "file_name string, x int, y int"
    )
    found = quality._rules(table, {"regla_x": F.col("x"), "regla_y": F.col("y")})
    assert found.columns == quality.VIOLATION_COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == [("regla_x", "a.csv", 2), ("regla_y", "c.csv", 3)]
