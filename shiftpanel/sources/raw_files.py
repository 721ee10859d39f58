"""Read yearly raw files of mixed formats into typed tables.

Input is a table of delivered files: ``file_name``, ``delivered_at`` and the
bytes as ``content``. A file is delimited Latin-1 text (``.csv``, ``.txt``) or
a statistical-package binary (``.dta``) and covers one batch of sites, so the
number of files grows with the data and not their size; each is decoded by one
task, many at a time. Everything after the decoding is columns and joins.

Column names are normalised (ASCII, lower case, words joined by ``_``). The
columns of the registry get their types; bad text becomes null. Other columns
are kept as text in ``otras``. Empty text is null, text of spaces stays. Cells
beyond the header line are left out; missing ones are null.

A file that lacks a required column gives no rows, only rows of
``missing_columns``.
"""

from __future__ import annotations

import csv
import io
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpanel.functions.codes import file_year

SEPARATORS = (";", ",", "\t", "|")
"""Field separators recognised in text files, in order of preference on ties."""

ENROLMENT_TYPES = {
    "periodo_anio": "int",
    "sede_codigo": "string",
    "jornada_codigo": "double",
    "grado_codigo": "int",
    "sedealum_cantidad": "double",
    "jorntra_cantidad_hombre": "double",
    "jorntra_cantidad_mujer": "double",
    "observacion": "string",
}
DIRECTORY_TYPES = {
    "periodo_anio": "int",
    "sede_codigo": "string",
    "codigointernomuni": "string",
    "codigointernodepto": "string",
    "depto": "string",
    "muni": "string",
}


def normalise_name(name: str) -> str:
    """ASCII snake case: accents dropped, lower case, non-alphanumerics become ``_``."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    snake = re.sub(r"[^0-9a-zA-Z]+", "_", ascii_name).strip("_").lower()
    return snake or "x"


def normalise_names(names: list[str]) -> list[str]:
    """Normalised names; one that is taken already gets the first free number from 2 as suffix."""
    out: list[str] = []
    for base in map(normalise_name, names):
        name, n = base, 2
        while name in out:
            name, n = f"{base}_{n}", n + 1
        out.append(name)
    return out


def sniff_separator(header: str) -> str:
    """The separator that splits the header line into the most fields."""
    return max(SEPARATORS, key=lambda s: (header.count(s), -SEPARATORS.index(s)))


def _as_text(value) -> str | None:
    """Text of a decoded cell; whole numbers are written without a decimal point."""
    if value is None or value != value or value == "":
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def file_rows(file_name: str, content: bytes) -> Iterator[list]:
    """The header of one file, then the cells of each of its rows; nothing for an empty file."""
    if not content:
        return
    if file_name.lower().endswith(".dta"):
        table = pd.read_stata(io.BytesIO(content), convert_categoricals=False, convert_dates=False)
        yield [str(c) for c in table.columns]
        yield from ([_as_text(v) for v in row] for row in table.itertuples(index=False, name=None))
        return
    text = content.decode("latin-1")
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=sniff_separator(text.split("\n", 1)[0]))
    yield from ([_as_text(v) for v in row] for row in rows if row)


def _cells(file_name: str, content: bytes) -> list[dict]:
    """The rows of one file by normalised column name."""
    rows = file_rows(file_name, content)
    header = normalise_names([c or "" for c in next(rows, [])])
    return [dict(zip(header, row + [None] * (len(header) - len(row)))) for row in rows]


def _header(file_name: str, content: bytes) -> list[str]:
    """The normalised column names of one file."""
    return normalise_names([c or "" for c in next(file_rows(file_name, content), [])])


def _of_file(function: Callable, schema: str) -> Column:
    """``function`` of each file's name and content.

    Whole files are large values, and an Arrow batch holds thousands of them; without Arrow, a
    task gets a few at a time.
    """
    return F.udf(function, schema, useArrow=False)("file_name", "content")


def _is(kind: str) -> Column:
    return F.lower("file_name").contains(kind)


def _missing(names: Column) -> Column:
    """The required columns that are not among ``names``, by the kind of file; ``matricula`` is any measure."""
    def absent(required: list[str]) -> Column:
        return F.array_except(F.array(*map(F.lit, required)), names)

    sexes = [F.array_contains(names, f"jorntra_cantidad_{s}") for s in ("hombre", "mujer")]
    measured = F.array_contains(names, "sedealum_cantidad") | (sexes[0] & sexes[1])
    no_measure = F.when(measured, F.array().cast("array<string>")).otherwise(F.array(F.lit("matricula")))
    enrolment = F.concat(absent(["periodo_anio", "sede_codigo", "jornada_codigo"]), no_measure)
    return (F.when(_is("matricula"), enrolment)
            .when(_is("caratula"), absent(["sede_codigo", "codigointernomuni"]))
            .otherwise(F.array().cast("array<string>")))


def missing_columns(files: DataFrame) -> DataFrame:
    """One row per file and required column that it lacks: (file_name, columna, anio)."""
    headers = files.select("file_name", _of_file(_header, "array<string>").alias("names"))
    return headers.select("file_name", F.explode(_missing(F.col("names"))).alias("columna"),
                          file_year("file_name").alias("anio"))


def _typed(files: DataFrame, kind: str, types: dict[str, str]) -> DataFrame:
    cells = F.explode(_of_file(_cells, "array<map<string,string>>")).alias("cells")
    rows = files.filter(_is(kind)).select("file_name", "delivered_at", cells)
    complete = rows.filter(F.size(_missing(F.map_keys("cells"))) == 0)

    def cell(name: str, to: str) -> Column:
        text = F.col("cells")[name]
        return (text if to == "string" else text.try_cast("double").try_cast(to)).alias(name)

    others = F.map_filter("cells", lambda name, _: ~name.isin(list(types)))
    return complete.select(
        "file_name", "delivered_at", *[cell(name, to) for name, to in types.items()],
        F.map_entries(others).cast("array<struct<columna:string,valor:string>>").alias("otras"),
        F.map_contains_key("cells", "sedealum_cantidad").alias("_one_count"),
    )


def land_enrolment_files(files: DataFrame) -> DataFrame:
    """The rows of all enrolment files, with the columns of the enrolment table and ``otras``.

    A file that has the single count is measured by it alone, even where it is null.
    """
    rows = _typed(files, "matricula", ENROLMENT_TYPES)
    for sex in ("hombre", "mujer"):
        name = f"jorntra_cantidad_{sex}"
        rows = rows.withColumn(name, F.when(~F.col("_one_count"), F.col(name)))
    return rows.withColumn("sede_codigo_num", F.lit(None).cast("double")).drop("_one_count")


def land_directory_files(files: DataFrame) -> DataFrame:
    """The rows of all site directory files, codes as typed."""
    return _typed(files, "caratula", DIRECTORY_TYPES).drop("_one_count")
