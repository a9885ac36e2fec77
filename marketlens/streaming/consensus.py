"""Each stock's standing analyst consensus, kept current as ratings stream in.

A micro-batch adds its ratings, one for each firm, stock and day, to a table, and then the consensus of
the stocks that it names is worked out again from all that table has on them. So a late rating corrects
the days it affects, and neither the order of the rows nor their batches change the result. Both tables
get one part for each batch, which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import ratings as rt
from marketlens.sources import schemas
from marketlens.sources.store import TableStore

RATINGS_TABLE, CHANGES_TABLE = "standing_ratings", "consensus_changes"


def update_consensus(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Applies one micro-batch of ratings."""
    part = f"batch-{batch_id}"
    store.append_part(rt.standing_ratings(batch), RATINGS_TABLE, part)
    touched = batch.select("stock").distinct()
    known = store.read(RATINGS_TABLE, schemas.STANDING_RATINGS).join(touched, "stock", "left_semi")
    store.append_part(rt.consensus_changes(known).withColumn("batch", F.lit(batch_id).cast("long")), CHANGES_TABLE, part)


def stream_consensus_changes(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over the rating files at ``source``; with ``available_now`` it stops at their end."""
    reader = spark.readStream.schema(schemas.RATING_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: update_consensus(store, batch, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def current_changes(store: TableStore) -> DataFrame:
    """The days on which a stock's consensus turned, each stock as its latest batch left it."""
    changes = store.read(CHANGES_TABLE, schemas.CONSENSUS_CHANGES)
    latest = changes.groupBy("stock").agg(F.max("batch").alias("batch"))
    return changes.join(latest, ["stock", "batch"], "left_semi").drop("batch")
