"""Spark plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.text import PIECE_BYTES, pieces
from marketlens.workers import share_package


def schema_with(docs: DataFrame, added: str, without: tuple[str, ...] = ()) -> StructType:
    """The columns of ``docs``, less ``without``, with those of the DDL string ``added`` at the
    end; an added column takes the place of one that has its name."""
    new = StructType.fromDDL(added) if added else StructType()
    drop = {n.lower() for n in (*new.fieldNames(), *without)}
    return StructType([f for f in docs.schema.fields if f.name.lower() not in drop] + new.fields)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
              added: str, without: tuple[str, ...] = (), size: int = PIECE_BYTES) -> DataFrame:
    """Each document with more columns, computed piece by piece on Arrow batches.

    ``function`` gets a batch of whole documents and returns the arrays of the ``added``
    columns. It may also return ``text`` to replace the texts.
    """
    share_package(docs.sparkSession)
    schema = schema_with(docs, added, without)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=size):
            new = function(piece)
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else piece.column(n) for n in names], names=names)

    return docs.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The folder named in ``spark.checkpoint.dir`` is used; where that is unset, one beside the
    SQL warehouse.
    """
    from marketlens.sources.store import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str, share: int = 10_000) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row for each key and the ``count`` of its rows.

    A key with more than one ``share``-th of all counted rows would load one task. There are fewer
    than ``share`` such keys, so they are broadcast and their rows stay where they are; only rows of
    rarer keys are shuffled. ``keyed`` is read several times and should be a written table.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    often = F.broadcast(keyed.where(F.col(count) > total / share))
    rare = keyed.where(F.col(count) <= total / share)
    return rows.join(often, keys).unionByName(rows.join(often.select(keys), keys, "left_anti").join(rare, keys))
