"""Missing tables and columns are named together; reference lists survive CSV."""

from __future__ import annotations

import pytest

from shiftpanel.plans import evaluation
from shiftpanel.sources import input_check, reference_lists


def test_all_missing_inputs_are_named_at_once(spark, tmp_path):
    write = lambda name, schema: spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("enrolment", "FILE_NAME string, delivered_at timestamp, periodo_anio int, sede_codigo string, jorntra_cantidad_hombre double")
    write("site_directory", "file_name string, sede_codigo string, codigointernomuni string")
    write("code_crosswalk", "cod_original string")
    want = {("enrolment", "jornada_codigo"), ("enrolment", "matricula"), ("municipality_codes", None), ("code_crosswalk", "cod_vigente")}
    assert {tuple(r) for r in input_check.input_table_check(spark, str(tmp_path)).collect()} == want
    with pytest.raises(ValueError, match=r"enrolment.jornada_codigo, enrolment.matricula, municipality_codes, code_crosswalk.cod_vigente"):
        evaluation.evaluation_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_lists_keep_their_text(spark, tmp_path):
    codes, crosswalk = tmp_path / "codes.csv", tmp_path / "crosswalk.csv"
    codes.write_text('extra,DPTO,Cod_Mpio,nom_mpio\n1,"ANTIOQUIA, ""A""", 05001\t,"Medellín\nsur"\n2,NA,00012,\n2,NA,00012,\n', encoding="utf-8")
    crosswalk.write_text("cod_vigente,cod_original\n05001,05999\n", encoding="utf-8")
    got, changes = reference_lists.land_reference_lists(spark, str(codes), str(crosswalk))
    row = ("00012", None, None, None, None)
    assert sorted(tuple(r) for r in got.collect()) == [row, row, ("05001", "Medellín\nsur", None, 'ANTIOQUIA, "A"', None)]
    assert [tuple(r)[:2] for r in changes.collect()] == [("05999", "05001")]
    crosswalk.write_text("cod_vigent\n05001\n", encoding="utf-8")
    codes.write_text("nom_mpio\nx\n", encoding="utf-8")
    with pytest.raises(ValueError, match="cod_mpio, cod_original, cod_vigente"):
        reference_lists.land_reference_lists(spark, str(codes), str(crosswalk))
