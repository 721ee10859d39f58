"""The written run: refreshes, failures that leave it as it was, and the stream of totals."""

from __future__ import annotations

import pytest

from shiftpanel.operators import linkage, quality
from shiftpanel.plans import evaluation, refresh
from shiftpanel.sources.tables import Inputs
from shiftpanel.streaming import file_totals
from tests import builders

A, B = "105001000001", "105002000002"
LATE = builders.DELIVERED.replace(year=2023)


def rows_of(year, pupils, name="a", **more):
    return [{"file_name": f"{year}_{name}.csv", "sede_codigo": s, "jornada_codigo": 6.0, "sedealum_cantidad": n, **more}
            for s, n in pupils.items()]


def listing(spark, years):
    return builders.directory(spark, [
        {"file_name": f"{y}_d.csv", "sede_codigo": s, "codigointernomuni": s[1:6]} for y in years for s in (A, B)])


@pytest.fixture()
def run(spark, tmp_path):
    """A run over 2014 and 2015, and its reference lists."""
    lists = {"code_crosswalk": builders.crosswalk(spark, []), "municipality_codes": builders.codes(spark, ["05001", "05002"])}
    first = rows_of(2014, {A: 1.0, B: 2.0}) + rows_of(2015, {A: 3.0, B: 4.0})
    inputs = Inputs.of(spark, enrolment=builders.enrolment(spark, first), site_directory=listing(spark, [2014, 2015]), **lists)
    evaluation.evaluate(inputs, str(tmp_path))
    return str(tmp_path), first, lists


def refreshed(spark, run, rows, years=()):
    output, _, lists = run
    return refresh.incremental_year_refresh(spark, output, builders.enrolment(spark, rows), listing(spark, years),
                                            lists["code_crosswalk"], lists["municipality_codes"])


def test_redelivered_and_new_years_equal_a_full_run(spark, run):
    _, first, lists = run
    later = rows_of(2015, {A: 9.0}, "b", delivered_at=LATE) + rows_of(2016, {A: 5.0, B: 6.0})
    whole = linkage.municipal_panel(linkage.linked_sites(
        builders.enrolment(spark, first + later), listing(spark, [2014, 2015, 2016]), lists["code_crosswalk"]))
    expected = sorted(map(tuple, whole.collect()))
    assert ("05002", 2015) not in {r[:2] for r in expected}
    for _ in range(2):
        assert sorted(map(tuple, refreshed(spark, run, later, [2016]).collect())) == expected


@pytest.mark.parametrize("rows, rule", [
    (rows_of(2015, {A: None}, "b", delivered_at=LATE), "enrolment_sin_matricula"),
    ([{"file_name": "notas.csv", "sede_codigo": A, "sedealum_cantidad": 1.0}], "enrolment_sin_anio"),
    (rows_of(2018, {A: 1.0}), "caratula_faltante"),
])
def test_bad_new_file_leaves_the_run_as_it_was(spark, run, rows, rule):
    before = evaluation.read_latest(spark, run[0])
    with pytest.raises(quality.QualityError, match=rule):
        refreshed(spark, run, rows)
    assert evaluation.read_latest(spark, run[0]) == before


def test_stop_while_pointing_leaves_the_run_readable(spark, run, monkeypatch):
    before = evaluation.read_latest(spark, run[0])

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(evaluation, "write_latest", stop)
    with pytest.raises(KeyboardInterrupt):
        refreshed(spark, run, rows_of(2016, {A: 5.0}), [2016])
    assert evaluation.read_latest(spark, run[0]) == before
    assert spark.read.parquet(f"{run[0]}/{before}/panel_municipal").count() == 4


def test_stream_folds_a_repeated_batch_once(spark, tmp_path):
    state, sink = str(tmp_path / "state"), str(tmp_path / "sink")
    no_year = builders.enrolment(spark, [{"file_name": "notas.csv", "sede_codigo": A, "sedealum_cantidad": 1.0}])
    batches = [no_year, builders.enrolment(spark, rows_of(2014, {A: 1.0, B: 2.0})),
               builders.enrolment(spark, rows_of(2015, {A: 4.0})), no_year,
               builders.enrolment(spark, rows_of(2014, {A: 7.0}, "b", delivered_at=LATE))]
    for n, batch in enumerate(batches):
        for _ in range(2):
            file_totals.fold_batch(spark, batch, n, state, sink)
    got = sorted(map(tuple, file_totals.latest_totals(spark, sink).collect()))
    assert got == [(2014, "2014_b.csv", 1, 1, 7.0, 7.0), (2015, "2015_a.csv", 1, 1, 4.0, 4.0)]


def test_stream_takes_a_delivery_of_many_files_at_once_and_resumes(spark, tmp_path):
    source, state, sink = (str(tmp_path / name) for name in ("source", "state", "sink"))
    first = builders.enrolment(spark, rows_of(2014, {A: 1.0, B: 2.0}) + rows_of(2015, {A: 4.0}))
    late = builders.enrolment(spark, rows_of(2014, {A: 7.0, B: 1.0}, "b", delivered_at=LATE))
    expected = [(2014, "2014_a.csv", 2, 2, 3.0, 3.0), (2015, "2015_a.csv", 1, 1, 4.0, 4.0)]
    for batch, delivery in enumerate((first, late)):
        delivery.repartition(3, "sedealum_cantidad").write.option("maxRecordsPerFile", 1).mode("append").parquet(source)
        got = file_totals.stream_current_file_totals(spark, source, delivery.schema, state, sink)
        assert sorted(map(tuple, got.collect())) == expected
        assert sorted(f.name for f in (tmp_path / "sink" / "totals").iterdir()) == [f"batch={n}" for n in range(batch + 1)]
        expected[0] = (2014, "2014_b.csv", 2, 2, 8.0, 8.0)
