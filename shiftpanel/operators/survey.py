"""Labour outcomes of mothers from the household survey, linked to the treatment panel.

A mother is a woman of working age who heads a household, or is the head's
partner, where a child of the head of school age lives. Outcomes are weighted by the expansion
factor, so each municipality and year stands for its people and not for its
interviews. People are joined by household and by person, never by municipality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpanel.operators import effects

SCHOOL_AGES = (6, 17)
MOTHER_AGES = (18, 55)
OUTCOMES = ("participacion", "informalidad", "horas", "ingreso")


def _weighted_mean(value: Column) -> Column:
    """Mean by expansion factor over the rows where the value is known."""
    known = F.when(value.isNotNull(), F.col("factor"))
    return F.try_divide(F.sum(value * F.col("factor")), F.sum(known))


def outcome_panel(persons: DataFrame, work: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per municipality and year of the panel in which mothers were interviewed.

    participacion: share who work or seek work; informalidad: share of the
    working whose job is informal; horas, ingreso: means over those who report them.
    """
    pupils = persons.filter((F.col("parentesco") == 3) & F.col("edad").between(*SCHOOL_AGES))
    women = persons.filter((F.col("sexo") == 2) & F.col("edad").between(*MOTHER_AGES) & F.col("parentesco").isin(1, 2))
    mothers = women.join(pupils.select("hogar_id"), "hogar_id", "left_semi")
    answers = mothers.join(work, "persona_id")
    outcomes = answers.groupBy("cod_mpio", "anio").agg(
        F.count(F.lit(1)).alias("madres"),
        F.sum("factor").alias("poblacion"),
        _weighted_mean(F.col("condicion").isin("ocupado", "desocupado").cast("double")).alias("participacion"),
        _weighted_mean(F.col("informal").cast("double")).alias("informalidad"),
        _weighted_mean(F.col("horas_semana")).alias("horas"),
        _weighted_mean(F.col("ingreso_mes")).alias("ingreso"),
    )
    return outcomes.join(panel.select("cod_mpio", "anio", "cobertura_ju", "anio_adopcion", "gname"),
                         ["cod_mpio", "anio"])


def adoption_effects(outcomes: DataFrame) -> DataFrame:
    """Effect of adoption on each outcome, by cohort and year, against municipalities that never adopt."""
    each = [
        effects.group_time_att(outcomes, name).select(
            F.lit(name).alias("resultado"), "g", "t", "base", F.col("n_treated").alias("n_tratados"),
            F.col("n_control").alias("n_controles"), F.col("att").alias("efecto"))
        for name in OUTCOMES
    ]
    return reduce(DataFrame.unionByName, each)
