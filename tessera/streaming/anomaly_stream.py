"""Keeping the per-file turbine anomaly report current as sample lines arrive.

The sample table is read as a file stream.  All part files that arrived since
the last batch make up the next one: a file's lines may lie in many parts, and
each batch frames the stored lines of its files anew.  Each micro-batch is
handled in ``foreachBatch``:

1. its lines are written under ``samples/batch_id=<id>``, dealt to buckets by
   file name (overwritten on a replay, so a restarted batch never adds lines
   twice); later batches read the buckets of their own files only;
2. the files it touched are re-framed from all of their stored lines (copies
   of a line count once), scored with the saved wind-speed model loaded once
   at start, and their report rows written under ``report/batch_id=<id>``.

The current report is, per file, the row of its latest batch.  Once every
input file has been processed it equals the batch report over the whole
table.  Offsets live in the stream's checkpoint folder under the work folder,
which belongs to one model: a new model scores all input again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.models.boosting import predict
from tessera.operators.anomaly import anomaly_report, residuals
from tessera.operators.frames import TARGET, sample_lines
from tessera.plans.turbine import ANOMALY_K, FIXED_SIGMA, ensure_wind_model, scored_frames
from tessera.operators.frames import frame_features
from tessera.session import path_exists, state_path

#: Parts of the stored samples by file name.
BUCKETS = 64


def _latest_report(spark: SparkSession, report_dir: str) -> DataFrame:
    rows = spark.read.parquet(report_dir)
    w = Window.partitionBy("file").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def start_anomaly_stream(spark: SparkSession, source: str, work: str, model, max_files_per_trigger: int | None = None):
    """Start the streaming report over the Parquet files, or folders of part files, that ``source`` matches.

    ``max_files_per_trigger`` makes batches smaller, at the price of framing files again that span them.
    """
    schema = spark.read.parquet(source).schema
    samples_dir = f"{work}/samples"
    report_dir = f"{work}/report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = sample_lines(batch).withColumn("bucket", F.pmod(F.xxhash64("source_file"), F.lit(BUCKETS)))
        lines.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{samples_dir}/batch_id={batch_id}")
        arrived = session.read.schema(lines.schema).parquet(f"{samples_dir}/batch_id={batch_id}")
        buckets = [row[0] for row in arrived.select("bucket").distinct().collect()]
        stored = (session.read.schema(lines.schema).parquet(samples_dir).filter(F.col("bucket").isin(buckets))
                  .drop("batch_id", "bucket"))
        touched = arrived.select("source_file").distinct()
        files = stored.join(touched, "source_file", "left_semi")
        frames = scored_frames(frame_features(files))
        scored = residuals(predict(model, frames), TARGET)
        report = anomaly_report(scored, k=ANOMALY_K, sigma=FIXED_SIGMA)
        report.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).start())


def streaming_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the sample table until all input is processed; return the current report."""
    model = ensure_wind_model(spark, data_dir)
    work = state_path(spark, "streams/turbine_anomalies", os.path.abspath(data_dir), model.uid, per_run=False)
    query = start_anomaly_stream(spark, f"{data_dir.rstrip('/')}/turbine_samples*.parquet", work, model)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"anomaly stream failed: {query.exception()}")
    report_dir = f"{work}/report"
    if not path_exists(spark, report_dir):
        return spark.createDataFrame([], _latest_schema())
    return _latest_report(spark, report_dir)


def _latest_schema() -> str:
    return ("file string, wtur_id string, timestamp timestamp_ntz, anomaly_count bigint, count bigint, "
            "anomaly_rate double, mse double, std double, wtur_flt_main int")
