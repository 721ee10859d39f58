"""Access to the input tables of a run, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ENROLMENT = "enrolment"
SITE_DIRECTORY = "site_directory"
MUNICIPALITY_CODES = "municipality_codes"
CODE_CROSSWALK = "code_crosswalk"
SURVEY_DEPARTMENTS = "survey_departments"
RAW_FILES = "raw_files"
SURVEY_PERSONS = "survey_persons"
SURVEY_WORK = "survey_work"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Inputs:
    """The tables of one run, read lazily from ``folder``."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Inputs":
        """Inputs from DataFrames already at hand (e.g. a subset of deliveries)."""
        inputs = cls(spark, "")
        inputs._cache.update(frames)
        return inputs

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def enrolment(self) -> DataFrame:
        return self._get(ENROLMENT)

    @property
    def site_directory(self) -> DataFrame:
        return self._get(SITE_DIRECTORY)

    @property
    def municipality_codes(self) -> DataFrame:
        return self._get(MUNICIPALITY_CODES)

    @property
    def code_crosswalk(self) -> DataFrame:
        return self._get(CODE_CROSSWALK)

    @property
    def survey_departments(self) -> DataFrame:
        return self._get(SURVEY_DEPARTMENTS)

    @property
    def raw_files(self) -> DataFrame:
        return self._get(RAW_FILES)

    @property
    def survey_persons(self) -> DataFrame:
        return self._get(SURVEY_PERSONS)

    @property
    def survey_work(self) -> DataFrame:
        return self._get(SURVEY_WORK)
