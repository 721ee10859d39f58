"""From the raw yearly files to the written panel and its audits, in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.functions.codes import file_year
from shiftpanel.operators import linkage
from shiftpanel.plans import evaluation
from shiftpanel.session import materialize, scratch_dir
from shiftpanel.sources import raw_files
from shiftpanel.sources.tables import Inputs

LEFT_OUT = (2017, 2020)
"""Years without usable enrolment files, unless others are given."""


def panel_from_raw_files(spark: SparkSession, folder: str, output: str | None = None,
                         threshold: float = linkage.DEFAULT_THRESHOLD,
                         left_out: Sequence[int] = LEFT_OUT) -> DataFrame:
    """Read, check, link and write the raw files of ``folder``; returns the municipal panel.

    All files of a year count together. Missing columns are listed with all
    other failures (rule ``columna_faltante_<column>``), and nothing is written then.
    """
    i = Inputs(spark, folder)
    year = file_year("file_name")
    files = i.raw_files.filter(year.isNull() | ~year.isin(list(left_out)))
    found = raw_files.missing_columns(files).select(
        F.concat(F.lit("columna_faltante_"), "columna").alias("regla"), "file_name", F.lit(1).cast("bigint").alias("n"))
    landed = Inputs.of(
        spark, code_crosswalk=i.code_crosswalk, municipality_codes=i.municipality_codes,
        enrolment=raw_files.land_enrolment_files(files),
        site_directory=materialize(raw_files.land_directory_files(files), "directories"))
    output = output or scratch_dir(spark, "panel_from_raw_files")
    version, _ = evaluation.evaluate(landed, output, threshold, every_file=True, found=found)
    return spark.read.parquet(f"{output}/{version}/panel_municipal")
