"""Small input tables built inside the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ENROLMENT_SCHEMA = (
    "file_name string, delivered_at timestamp, periodo_anio int, sede_codigo string, "
    "sede_codigo_num double, jornada_codigo double, grado_codigo int, sedealum_cantidad double, "
    "jorntra_cantidad_hombre double, jorntra_cantidad_mujer double, observacion string"
)
DIRECTORY_SCHEMA = (
    "file_name string, periodo_anio int, sede_codigo string, codigointernomuni string, "
    "codigointernodepto string, depto string, muni string"
)
CODES_SCHEMA = "cod_mpio string, nom_mpio string, cod_dpto string, dpto string, tipo_municipio string"
CROSSWALK_SCHEMA = (
    "cod_original string, cod_vigente string, nombre_original string, nombre_vigente string, "
    "motivo string, fuente string"
)

DELIVERED = dt.datetime(2020, 1, 1, 0, 0)


def enrolment(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Enrolment rows from dicts; missing fields are null, delivery defaults to one date."""
    cols = [c.split()[0] for c in ENROLMENT_SCHEMA.split(", ")]
    data = []
    for r in rows:
        r = {"delivered_at": DELIVERED, **r}
        if "periodo_anio" not in r and r.get("file_name", "")[:4].isdigit():
            r["periodo_anio"] = int(r["file_name"][:4])
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, ENROLMENT_SCHEMA)


def directory(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in DIRECTORY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], DIRECTORY_SCHEMA)


def codes(spark: SparkSession, values: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(c, f"Municipio {c}", c[:2], f"Depto {c[:2]}", "municipio") for c in values], CODES_SCHEMA
    )


def crosswalk(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(a, b, "viejo", "nuevo", "cambio", "acto") for a, b in pairs], CROSSWALK_SCHEMA
    )
