"""Raw files written by hand: quoting, names, missing columns, binaries (all made up for the test)."""

from __future__ import annotations

import io

import pandas as pd

from shiftpanel.sources import raw_files
from tests import builders

SCHEMA = "file_name string, delivered_at timestamp, content binary"


def files(spark, contents):
    return spark.createDataFrame([(n, builders.DELIVERED, bytearray(c)) for n, c in contents.items()], SCHEMA)


def test_names_stay_unique():
    assert raw_files.normalise_names(["a", "a", "a_2"]) == ["a", "a_2", "a_2_2"]
    assert raw_files.normalise_names(["Sede Código", "SEDE.CODIGO", ""]) == ["sede_codigo", "sede_codigo_2", "x"]


def test_quoted_text_survives(spark):
    text = ('Periodo Año;Periodo.Anio;SEDE_CODIGO;Jornada Código;sedealum cantidad;Observación\r\n'
            'x;2014;005001;6;3;"dijo ""sí""; luego\nno"\r\n'
            ';2014;;malo;;  \r\n')
    got = raw_files.land_enrolment_files(files(spark, {"2014_matricula.CSV": text.encode("latin-1")})).orderBy(
        "sede_codigo").collect()
    assert [(r.periodo_anio, r.sede_codigo, r.jornada_codigo, r.sedealum_cantidad, r.observacion) for r in got] == [
        (2014, None, None, None, "  "), (2014, "005001", 6.0, 3.0, 'dijo "sí"; luego\nno')]
    assert [tuple(o) for o in got[1].otras] == [("periodo_ano", "x")]


def test_missing_columns_are_listed_and_their_files_left_out(spark):
    table = files(spark, {
        "2014_matricula.txt": b"periodo_anio|sede_codigo|jornada_codigo|jorntra_cantidad_hombre\n2014|1|6|3\n",
        "2015_caratula.csv": b"", "notas.csv": b"a,b\n1,2\n",
        "2016_caratula.csv": b"sede_codigo,codigointernomuni\n",
    })
    assert sorted(map(tuple, raw_files.missing_columns(table).collect())) == [
        ("2014_matricula.txt", "matricula", 2014),
        ("2015_caratula.csv", "codigointernomuni", 2015), ("2015_caratula.csv", "sede_codigo", 2015)]
    assert raw_files.land_enrolment_files(table).count() == 0
    assert raw_files.land_directory_files(table).count() == 0


def test_numeric_codes_of_binaries_become_digits(spark):
    out = io.BytesIO()
    pd.DataFrame({"sede_codigo": [105001000000.0, None], "codigointernomuni": ["5001", ""], "muni": ["Bogotá", " "]}
                 ).to_stata(out, write_index=False, version=114)
    got = raw_files.land_directory_files(files(spark, {"2019_caratula.dta": out.getvalue()})).collect()
    assert [(r.sede_codigo, r.codigointernomuni, r.muni) for r in got] == [
        ("105001000000", "5001", "Bogotá"), (None, None, " ")]


def test_files_reach_python_a_few_at_a_time(spark, capsys):
    table = files(spark, {"2014_matricula.csv": b"periodo_anio\n2014\n"})
    for read in (raw_files.missing_columns, raw_files.land_enrolment_files, raw_files.land_directory_files):
        read(table).explain()
        plan = capsys.readouterr().out
        assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan and "Arrow" not in plan
