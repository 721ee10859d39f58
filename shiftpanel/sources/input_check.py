"""Names every input table and required column that is missing, before a run starts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shiftpanel.sources import tables

REQUIRED = {
    tables.ENROLMENT: ("file_name", "delivered_at", "periodo_anio", "sede_codigo", "jornada_codigo"),
    tables.SITE_DIRECTORY: ("file_name", "sede_codigo", "codigointernomuni"),
    tables.MUNICIPALITY_CODES: ("cod_mpio",),
    tables.CODE_CROSSWALK: ("cod_original", "cod_vigente"),
}
#: An enrolment table has a measure if it has all columns of one of these.
MEASURES = ({"sedealum_cantidad"}, {"jorntra_cantidad_hombre", "jorntra_cantidad_mujer"})


def _columns(spark: SparkSession, folder: str, table: str) -> set[str] | None:
    """The table's column names in lower case, or None if there is no such table."""
    try:
        return {name.lower() for name in tables.read_table(spark, folder, table).columns}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def missing_inputs(spark: SparkSession, folder: str) -> list[tuple[str, str | None]]:
    """(table, column) for all that is missing; a missing table has no column. Only schemas are read."""
    found: list[tuple[str, str | None]] = []
    for table, required in REQUIRED.items():
        there = _columns(spark, folder, table)
        if there is None:
            found.append((table, None))
            continue
        found += [(table, column) for column in required if column not in there]
        if table == tables.ENROLMENT and not any(measure <= there for measure in MEASURES):
            found.append((table, "matricula"))
    return found


def input_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """``missing_inputs`` as a table (tabla, columna)."""
    return spark.createDataFrame(missing_inputs(spark, folder), "tabla string, columna string")


def require_inputs(spark: SparkSession, folder: str) -> None:
    """Raises ValueError naming all missing tables and columns of ``folder``."""
    found = missing_inputs(spark, folder)
    if found:
        raise ValueError("Missing inputs: " + ", ".join(table if column is None else f"{table}.{column}" for table, column in found))
