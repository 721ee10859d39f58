"""Landing by year: later deliveries replace their year, repeats change nothing, restarts resume."""

from __future__ import annotations

import os
import tempfile

import pytest

from shiftpanel import jobs
from shiftpanel.operators import quality
from shiftpanel.plans import landing_run
from tests import builders

SITE = "105001000001"


def landed(spark, target):
    rows = spark.read.parquet(f"{target}/enrolment").select("anio", "file_name", "matricula").collect()
    return sorted((r.anio, r.file_name, r.matricula) for r in rows)


def test_later_delivery_replaces_its_year_only(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="landing-"), "out")
    first = builders.enrolment(spark, [
        {"file_name": "2014_a.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0},
        {"file_name": "2015_a.csv", "sede_codigo": SITE, "sedealum_cantidad": 2.0},
        {"file_name": "notas.csv", "sede_codigo": SITE, "sedealum_cantidad": 9.0},
    ])
    ledger = landing_run.land_enrolment_table(spark, first, target)
    assert landed(spark, target) == [(2014, "2014_a.csv", 1.0), (2015, "2015_a.csv", 2.0)]
    assert [r.file_name for r in landing_run.files_without_year(ledger).collect()] == ["notas.csv"]

    late = builders.DELIVERED.replace(year=2023)
    second = first.unionByName(builders.enrolment(spark, [
        {"file_name": "2015_b.csv", "delivered_at": late, "sede_codigo": SITE, "sedealum_cantidad": 5.0},
    ]))
    landing_run.land_enrolment_table(spark, second, target)
    assert landed(spark, target) == [(2014, "2014_a.csv", 1.0), (2015, "2015_b.csv", 5.0)]

    ledger = landing_run.land_enrolment_table(spark, second, target)
    assert landed(spark, target) == [(2014, "2014_a.csv", 1.0), (2015, "2015_b.csv", 5.0)]
    current = sorted(r.file_name for r in ledger.filter("actual").collect())
    assert current == ["2014_a.csv", "2015_b.csv"]
    assert ledger.count() == 4


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture()
def open_files(spark, monkeypatch):
    """By written path: how many files a task may keep open instead of sorting its rows."""
    seen, writer = {}, type(spark.range(1).write)
    parquet = writer.parquet

    def watched(self, path, *args, **more):
        seen[path] = int(spark.conf.get(OPEN_FILES, None) or 0)
        return parquet(self, path, *args, **more)

    monkeypatch.setattr(writer, "parquet", watched)
    return seen


def test_years_are_written_side_by_side_without_sorting(spark, open_files, tmp_path):
    before = spark.conf.get(OPEN_FILES, None)
    rows = [{"file_name": f"{year}_a.csv", "sede_codigo": SITE, "sedealum_cantidad": float(n)}
            for n in range(20) for year in (2015, 2014, 2016)]
    landing_run.land_enrolment_table(spark, builders.enrolment(spark, rows).coalesce(1), str(tmp_path))
    assert open_files[f"{tmp_path}/enrolment"] >= 3
    assert spark.conf.get(OPEN_FILES, None) == before
    assert landed(spark, tmp_path) == sorted((int(r["file_name"][:4]), r["file_name"], r["sedealum_cantidad"]) for r in rows)


def test_ledger_job_lands_years_side_by_side(spark, open_files, tmp_path):
    rows = [{"file_name": f"{year}_a.csv", "sede_codigo": SITE, "sedealum_cantidad": 1.0} for year in (2015, 2014)]
    builders.enrolment(spark, rows).write.parquet(f"{tmp_path}/enrolment.parquet")
    ledger = jobs.landing_ledger(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted((r.anio, r.filas, r.actual) for r in ledger.collect()) == [(2014, 1, True), (2015, 1, True)]
    assert open_files[f"{tmp_path}/out/enrolment"] >= 2


def test_directory_landing_stops_on_bad_rows(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="landing-"), "out")
    good = builders.directory(spark, [{"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "5001"}])
    codes = builders.codes(spark, ["05001"])
    walk = builders.crosswalk(spark, [])
    out = landing_run.land_directory_table(spark, good, walk, codes, [2014], target)
    assert [(r.anio, r.cod_mpio) for r in out.collect()] == [(2014, "05001")]
    bad = builders.directory(spark, [
        {"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "5001"},
        {"file_name": "2014_d.csv", "sede_codigo": SITE, "codigointernomuni": "123456"},
    ])
    with pytest.raises(quality.QualityError):
        landing_run.land_directory_table(spark, bad, walk, codes, [2014], target)
    assert [(r.anio, r.cod_mpio) for r in spark.read.parquet(f"{target}/directory").collect()] == [(2014, "05001")]
