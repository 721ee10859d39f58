"""Panel semantics on small made-up inputs: measures, shifts, coverage, adoption, neighbours."""

from __future__ import annotations

import math


from shiftpanel.operators import anomalies, landing, linkage
from tests import builders

SITE_A = "105001000001"
SITE_B = "105001000002"


def panel_of(spark, enrol_rows, dir_rows, pairs=(), threshold=5.0):
    enrol = builders.enrolment(spark, enrol_rows)
    directory = builders.directory(spark, dir_rows)
    linked = linkage.linked_sites(enrol, directory, builders.crosswalk(spark, list(pairs)))
    return linked, linkage.municipal_panel(linked, threshold)


def test_layout_b_with_one_side_null_adds_nothing(spark):
    rows = [
        {"file_name": "2015_b.txt", "sede_codigo": SITE_A, "jornada_codigo": 6.0,
         "jorntra_cantidad_hombre": 3.0, "jorntra_cantidad_mujer": None},
        {"file_name": "2015_b.txt", "sede_codigo": SITE_A, "jornada_codigo": 1.0,
         "jorntra_cantidad_hombre": 4.0, "jorntra_cantidad_mujer": 6.0},
    ]
    _, panel = panel_of(spark, rows, [{"file_name": "2015_dir.csv", "sede_codigo": SITE_A,
                                       "codigointernomuni": "5001"}])
    r = panel.first()
    assert (r.cod_mpio, r.matricula_total, r.matricula_unica, r.cobertura_ju) == ("05001", 10.0, 0.0, 0.0)


def test_null_shift_counts_in_total_only(spark):
    rows = [
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "jornada_codigo": None, "sedealum_cantidad": 10.0},
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 6.0, "sedealum_cantidad": 10.0},
    ]
    _, panel = panel_of(spark, rows, [{"file_name": "2014_d.csv", "sede_codigo": SITE_A,
                                       "codigointernomuni": "05001"}])
    r = panel.first()
    assert (r.matricula_total, r.matricula_unica, r.cobertura_ju, r.gname) == (20.0, 10.0, 50.0, 2014)


def test_zero_enrolment_is_never_treated(spark):
    rows = [{"file_name": "2014_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 6.0, "sedealum_cantidad": 0.0}]
    _, panel = panel_of(spark, rows, [{"file_name": "2014_d.csv", "sede_codigo": SITE_A,
                                       "codigointernomuni": "05001"}])
    r = panel.first()
    assert r.cobertura_ju is None and r.anio_adopcion is None and r.gname == 0


def test_first_crossing_is_kept_and_rounded_value_counts(spark):
    # coverage 4.996 (rounds to 5.00), then 2, then 7: adoption in the first year
    rows = []
    for year, single, total in ((2014, 4996.0, 100000.0), (2015, 2.0, 100.0), (2016, 7.0, 100.0)):
        rows.append({"file_name": f"{year}_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 6.0,
                     "sedealum_cantidad": single})
        rows.append({"file_name": f"{year}_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 1.0,
                     "sedealum_cantidad": total - single})
    dirs = [{"file_name": f"{y}_d.csv", "sede_codigo": SITE_A, "codigointernomuni": "05001"}
            for y in (2014, 2015, 2016)]
    _, panel = panel_of(spark, rows, dirs)
    got = {r.anio: (r.cobertura_ju, r.gname) for r in panel.collect()}
    assert got == {2014: (5.0, 2014), 2015: (2.0, 2014), 2016: (7.0, 2014)}


def test_unmatched_reasons_and_crosswalk(spark):
    rows = [
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 1.0, "sedealum_cantidad": 5.0},
        {"file_name": "2014_a.csv", "sede_codigo": SITE_B, "jornada_codigo": 1.0, "sedealum_cantidad": 7.0},
        {"file_name": "2014_a.csv", "sede_codigo": "105001000003", "jornada_codigo": 1.0, "sedealum_cantidad": 9.0},
    ]
    dirs = [
        {"file_name": "2014_d.csv", "sede_codigo": f" {SITE_A} ", "codigointernomuni": "94663"},
        {"file_name": "2014_d.csv", "sede_codigo": SITE_B, "codigointernomuni": " \t "},
    ]
    linked, panel = panel_of(spark, rows, dirs, pairs=[("94663", "94343")])
    assert [(r.cod_mpio, r.matricula_total) for r in panel.collect()] == [("94343", 5.0)]
    reasons = {r.sede_codigo: (r.motivo, r.matricula) for r in linkage.unmatched_sites(linked).collect()}
    assert reasons == {SITE_B: ("caratula_sin_municipio", 7.0),
                       "105001000003": ("sede_ausente_de_la_caratula", 9.0)}
    recode = [tuple(r) for r in linkage.recode_report(linked).collect()]
    assert recode == [(2014, "94663", "94343", 1, 5.0)]
    audit = linkage.join_audit(linked).first()
    assert (audit.sedes, audit.sin_mpio, audit.reasignadas, audit.cambian_dpto) == (3, 2, 1, 1)
    assert (audit.matricula, audit.matr_sin_mpio) == (21.0, 16.0)


def test_later_delivery_replaces_earlier_file(spark):
    late = builders.DELIVERED.replace(year=2023)
    rows = [
        {"file_name": "2016_early.csv", "sede_codigo": SITE_A, "sedealum_cantidad": 100.0},
        {"file_name": "2016_late.csv", "delivered_at": late, "sede_codigo": SITE_A, "sedealum_cantidad": 3.0},
        {"file_name": "2016_late.csv", "delivered_at": late, "sede_codigo": SITE_A, "sedealum_cantidad": 3.0},
    ]
    current = landing.current_enrolment(builders.enrolment(spark, rows))
    assert [(r.file_name, r.matricula) for r in current.collect()] == [("2016_late.csv", 3.0)] * 2


def test_numeric_site_codes_join_as_text(spark):
    rows = [{"file_name": "2019_n.dta", "sede_codigo_num": 108001000000.0, "sedealum_cantidad": 4.0}]
    current = landing.current_enrolment(builders.enrolment(spark, rows)).first()
    assert (current.sede_codigo, current.cod_embebido) == ("108001000000", "08001")


def test_neighbour_ratios(spark):
    panel = spark.createDataFrame(
        [("05001", 2014, 10.0), ("05001", 2015, 20.0), ("05001", 2016, 0.0), ("05001", 2018, 7.0),
         ("05002", 2014, 5.0)],
        "cod_mpio string, anio int, matricula_total double",
    )
    got = {(r.cod_mpio, r.anio): r.razon for r in anomalies.neighbour_ratio(panel, "cod_mpio").collect()}
    assert got[("05001", 2014)] == 0.5 and got[("05001", 2015)] == 4.0
    assert got[("05001", 2016)] == 0.0 and math.isinf(got[("05001", 2018)])
    assert got[("05002", 2014)] is None


def test_file_without_department_still_reported(spark):
    rows = [
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "sedealum_cantidad": 5.0},
        {"file_name": "2015_a.csv", "sede_codigo": "199001000001", "sedealum_cantidad": 5.0},
    ]
    enrol = builders.enrolment(spark, rows)
    totals = landing.site_totals(*landing.stored_facts(enrol))
    got = {r.file_name: (r.sedes, r.matricula) for r in anomalies.raw_department_by_file(totals, "05").collect()}
    assert got == {"2014_a.csv": (1, 5.0), "2015_a.csv": (0, 0.0)}


def test_mass_balance_holds(spark):
    rows = [
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "jornada_codigo": 6.0, "sedealum_cantidad": 5.0},
        {"file_name": "2014_a.csv", "sede_codigo": SITE_B, "jornada_codigo": 6.0, "sedealum_cantidad": 7.0},
    ]
    dirs = [{"file_name": "2014_d.csv", "sede_codigo": SITE_A, "codigointernomuni": "05001"}]
    enrol = builders.enrolment(spark, rows)
    sites = linkage.site_years(landing.site_totals(*landing.stored_facts(enrol)))
    linked = linkage.link(sites, landing.clean_directory(builders.directory(spark, dirs),
                                                         builders.crosswalk(spark, [])))
    r = linkage.mass_balance(sites, linked, linkage.municipal_panel(linked)).first()
    assert (r.matricula, r.matricula_panel, r.matricula_sin_mpio, r.cuadra) == (12.0, 5.0, 7.0, True)


def test_changes_split_by_what_sites_did(spark):
    """Five sites, made up for the test: one stays, one opens, one closes, two swap municipalities."""
    def site(n):
        return f"10500100000{n}"

    pupils = {2014: {1: 10.0, 3: 7.0, 4: 5.0, 5: 2.0}, 2016: {1: 13.0, 2: 4.0, 4: 6.0, 5: 3.0}}
    places = {2014: {1: "05001", 3: "05001", 4: "05001", 5: "05002"},
              2016: {1: "05001", 2: "05001", 4: "05002", 5: "05001"}}
    enrol = builders.enrolment(spark, [
        {"file_name": f"{y}_a.csv", "sede_codigo": site(s), "sedealum_cantidad": n}
        for y, sites in pupils.items() for s, n in sites.items()])
    dirs = builders.directory(spark, [
        {"file_name": f"{y}_d.csv", "sede_codigo": site(s), "codigointernomuni": m}
        for y, sites in places.items() for s, m in sites.items()])
    sites = linkage.site_years(landing.site_totals(*landing.stored_facts(enrol)))
    linked = linkage.link(sites, landing.clean_directory(dirs, builders.crosswalk(spark, [])))
    got = {r[0]: tuple(r[1:]) for r in linkage.change_sources(sites, linked).collect()}
    assert got == {"05001": (2016, 2014, -2.0, 3.0, 4.0, 3.0, -7.0, -5.0),
                   "05002": (2016, 2014, 4.0, 0.0, 0.0, 6.0, 0.0, -2.0)}


def test_panel_reads_enrolment_once(spark, tmp_path):
    """The panel's plan starts from the stored facts, not from the enrolment."""
    enrol = builders.enrolment(spark, [
        {"file_name": "2014_a.csv", "sede_codigo": SITE_A, "sedealum_cantidad": 5.0}])
    enrol.write.parquet(str(tmp_path / "enrolment"))
    dirs = builders.directory(spark, [{"file_name": "2014_d.csv", "sede_codigo": SITE_A, "codigointernomuni": "5001"}])
    panel = linkage.municipal_panel(linkage.linked_sites(
        spark.read.parquet(str(tmp_path / "enrolment")), dirs, builders.crosswalk(spark, [])))
    assert not [f for f in panel.inputFiles() if str(tmp_path) in f]
