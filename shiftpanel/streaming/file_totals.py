"""Running per-year enrolment totals while delivered files stream in.

The stream reads delivered files (Parquet, enrolment schema) as they arrive; a
delivery may be many files. Each micro-batch is reduced to facts per delivered file and site and
written under the state folder at a path named by the batch id: a replayed
batch overwrites its own facts, so a restart never counts a file twice. The
totals of the years touched by the batch are then recomputed from the facts of
each year's latest delivery, which retracts the contribution of a superseded
file. The totals table (one row per year) is written per batch id as well; a
batch starts from the newest totals before its own, so a replay gives the same
table again.

Facts keep the two measure layouts apart, so the layout of a delivery is exact
even when it spans batches. Files whose name has no year count nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shiftpanel.functions.codes import sum_or_zero
from shiftpanel.operators import landing
from shiftpanel.session import read_if_there

TOTALS_SCHEMA = ("anio int, file_name string, filas bigint, sedes bigint, matricula double, "
                 "matricula_unica double")
TOTALS_COLUMNS = [c.split()[0] for c in TOTALS_SCHEMA.split(", ")]
FACTS_SCHEMA = ("file_name string, delivered_at timestamp, sede_codigo string, filas bigint, sum_a double, "
                "sum_b double, unica_a double, unica_b double, has_a boolean, has_b boolean, anio_malo bigint, "
                "batch bigint, anio int")


def year_totals(facts: DataFrame) -> DataFrame:
    """Totals of each year's latest delivery, from the site facts of those years."""
    current = landing.site_totals(facts, landing.ledger(facts)).filter("actual")
    return current.groupBy("anio", "file_name").agg(
        F.sum("filas").alias("filas"),
        F.count_distinct("sede_codigo").alias("sedes"),
        sum_or_zero("matricula").alias("matricula"),
        sum_or_zero("matricula_unica").alias("matricula_unica"),
    ).select(*TOTALS_COLUMNS)


def latest_totals(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The totals written by the newest batch, or by the newest one before batch ``before``."""
    versions = read_if_there(spark, f"{sink}/totals", f"{TOTALS_SCHEMA}, batch bigint")
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.filter(F.col("batch") == F.lit(newest)).select(*TOTALS_COLUMNS)


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, sink: str) -> None:
    """Fold one micro-batch into the facts and rewrite the touched years' totals."""
    new = landing.site_facts(batch).filter(F.col("anio").isNotNull())
    new.write.mode("overwrite").partitionBy("anio").parquet(f"{state}/facts/batch={batch_id}")
    facts = read_if_there(spark, f"{state}/facts", FACTS_SCHEMA).filter(F.col("batch") <= batch_id)
    touched = [r.anio for r in facts.filter(F.col("batch") == batch_id).select("anio").distinct().collect()]
    inside = landing.in_years(touched)
    totals = latest_totals(spark, sink, before=batch_id).filter(~inside).unionByName(
        year_totals(facts.filter(inside).drop("batch")))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{sink}/totals/batch={batch_id}")


def start(spark: SparkSession, source: str, schema: StructType, state: str, sink: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``source``; a micro-batch takes all files that have arrived since the last.

    ``state`` holds the stream checkpoint and the site facts; both belong
    on the cluster's shared storage.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: fold_batch(spark, df, bid, state, sink))
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_current_file_totals(spark: SparkSession, source: str, schema: StructType, state: str,
                               sink: str) -> DataFrame:
    """Process every file now in ``source`` and return the current totals per year."""
    query = start(spark, source, schema, state, sink, available_now=True)
    query.awaitTermination()
    return latest_totals(spark, sink)
