"""The official code list and the code crosswalk, loaded from CSV files as text.

Files are UTF-8 with commas, a header line and double quotes where needed. No value is read
as a number or date, so codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.session import materialize

CODE_LIST = ("cod_mpio", "nom_mpio", "cod_dpto", "dpto", "tipo_municipio")
CROSSWALK = ("cod_original", "cod_vigente", "nombre_original", "nombre_vigente", "motivo", "fuente")
NEEDED = ("cod_mpio", "cod_original", "cod_vigente")


def read_list(spark: SparkSession, path: str, columns: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The ``columns`` of a CSV file as text, and those that it lacks (null here).

    Columns are found by name, whatever their case and order. Spaces and tabs around a value
    are dropped; empty values and NA become null.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    there = {name.strip(" \t﻿").lower(): f"`{name.replace('`', '``')}`" for name in reversed(raw.columns)}
    value = lambda name: F.regexp_replace(there[name], r"^[ \t]+|[ \t]+\z", "")
    found = [F.when(~value(c).isin("", "NA"), value(c)) if c in there else F.lit(None).cast("string") for c in columns]
    return raw.select(*(x.alias(c) for x, c in zip(found, columns))), [c for c in columns if c not in there]


def land_reference_lists(spark: SparkSession, codes_path: str, crosswalk_path: str) -> tuple[DataFrame, DataFrame]:
    """The code list and the crosswalk as stored tables; raises ValueError naming every needed column that is missing."""
    (codes, no_codes), (crosswalk, no_crosswalk) = read_list(spark, codes_path, CODE_LIST), read_list(spark, crosswalk_path, CROSSWALK)
    missing = [c for c in (*no_codes, *no_crosswalk) if c in NEEDED]
    if missing:
        raise ValueError(f"Reference lists lack the columns {', '.join(missing)}")
    return materialize(codes, "code_list"), materialize(crosswalk, "crosswalk")
