"""The nightly load as a stream: landed run files in, price history (and model runs) out.

The source is a folder where the price feed lands the Parquet files of one load run after the
other. A micro-batch may hold several runs, one run, or a part of one; ``foreachBatch`` applies
the loader's rule to it:

- a run's high-water mark comes from earlier runs only, by the small table of runs that each load
  adds to, so all parts of a run get the same mark, and so does a replayed batch;
- runs inside one batch are applied in ``refresh_date`` order with a running mark;
- each batch writes its rows to a partition of its own, which a replay replaces;
- bars dated at or before the mark are late and are dropped (``withWatermark`` would not do
  this: it only bounds state in stateful operators).

A run must have landed whole before the next one lands. The checkpoint folder records which files
were consumed, so a stopped stream resumes with the next ones. ``stream_trends`` also refits the
trailing-window trend for every run of a batch and writes one model run per run stamp, again when
more of the run arrives; a run whose completeness gate fails appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans import jobs
from marketlens.sources import loads, schemas
from marketlens.sources.store import TableStore


def bar_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bars as a stream, at most ``files_per_batch`` files in a micro-batch."""
    reader = spark.readStream.schema(schemas.PRICE_BARS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def load_batch(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Applies one micro-batch to the history; returns the stamps of its runs with their as-of
    dates (model_date, as_of), or None for an empty batch."""
    first_run = batch.agg(F.min("refresh_date")).first()[0]
    if first_run is None:
        return None
    earlier = jobs.run_dates(store).where(F.col("refresh_date") < F.lit(first_run))
    kept = loads.load_history(batch, jobs.greatest_date(earlier))
    jobs.append_history(store, kept, part=f"batch-{batch_id}")
    # The as-of dates need the whole run, also what came with earlier batches.
    runs = jobs.model_runs(jobs.run_dates(store).unionByName(batch.select("refresh_date", "date")))
    return runs.join(batch.select(F.col("refresh_date").alias("model_date")).distinct(), "model_date", "left_semi")


def refit_batch(store: TableStore, runs: DataFrame, universe_one: DataFrame,
                days: int = jobs.TREND_DAYS, min_rows: int = jobs.MIN_ROWS) -> None:
    """Refits the trailing window after every run of a batch and appends the model runs."""
    last_run, first_end = runs.agg(F.max("model_date"), F.min("as_of")).first()
    history = jobs.read_history(store).where(F.col("refresh_date") <= F.lit(last_run))
    history = history.where(F.col("date") >= F.date_sub(F.lit(first_end), days))  # no window begins before
    fits = jobs.fit_model_runs(history, runs, universe_one, days, min_rows)
    store.append_run(fits, jobs.RESULTS_TABLE, "model_date")


def stream_bars(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the load stream; with ``available_now`` it processes what has landed and stops."""
    def process(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch, batch_id)

    writer = bar_stream(spark, source, files_per_batch).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def stream_trends(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                  universe_one: DataFrame, files_per_batch: int | None = None, days: int = jobs.TREND_DAYS,
                  min_rows: int = jobs.MIN_ROWS, available_now: bool = True) -> StreamingQuery:
    """Starts the load-and-refit stream: each run is loaded, then its model run is written."""
    def process(batch: DataFrame, batch_id: int) -> None:
        runs = load_batch(store, batch, batch_id)
        if runs is not None:
            refit_batch(store, runs, universe_one, days, min_rows)

    writer = bar_stream(spark, source, files_per_batch).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def results(store: TableStore) -> DataFrame:
    """The model runs appended so far."""
    return store.read(jobs.RESULTS_TABLE, schemas.TREND_RESULTS)
