"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

Each document gets a MinHash signature with one branch for each of several trees. Documents that share
the prefix of a branch are candidates. All prefixes have one length, the longest by which pairs at the
threshold meet with the target recall, so a hash of each prefix is all that is kept. Candidates that
hang together are brought together once and compared exactly, with all others of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.frames import checkpointed, join_counted
from marketlens.llm.text import ALPHANUMERIC, mix, pieces, span_hash, split_words, utf8, windows
from marketlens.workers import share_package

FULL_PREFIX = 12


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest prefix by which pairs at the threshold meet in some tree with this recall."""
    length = FULL_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct n-gram hashes of all rows, row offsets). Words are runs of ASCII letters
    and digits and of non-ASCII characters, A-Z lower-cased. Fewer than n words are one n-gram."""
    words = split_words(*utf8(texts), ALPHANUMERIC, lower=True)
    first, key = windows(words, n)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < n))
    row = np.concatenate([np.searchsorted(words.offsets, first, "right") - 1, short])
    key = np.concatenate([key, span_hash(words.hash, words.offsets[short], words.offsets[short + 1])])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def branches(keys: np.ndarray, offsets: np.ndarray, trees: int, length: int) -> np.ndarray:
    """A hash of the branch prefix of every non-empty row in every tree."""
    rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(rows), trees), np.uint64)
    if len(rows):
        for tree in range(trees):
            for step in range(length):
                least = np.minimum.reduceat(mix(keys, 100 + tree * FULL_PREFIX + step), offsets[rows])
                result[:, tree] = mix(result[:, tree] ^ least)
    return result


def _similar(sets: list[np.ndarray], threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of sets, and which pairs in each are similar; pairs in different groups are not.

    Similar sets share one of their rarest elements, as many as may be missing and one more. Sets
    are grouped by these, then compared by a matrix product over the elements they share."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((element, count[element], row))
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    rare = order[place < (size - np.ceil(threshold * size - 1e-9) + 1)[row]]
    label = np.arange(len(sets))
    while True:  # each element takes the least label of its sets, then each set that of its elements
        least = np.full(len(count), len(sets))
        np.minimum.at(least, element[rare], label[row[rare]])
        new = label.copy()
        np.minimum.at(new, row[rare], least[element[rare]])
        new = new[new]
        if (new == label).all():
            break
        label = new
    groups = np.split(np.argsort(label, kind="stable"), np.flatnonzero(np.diff(np.sort(label))) + 1)
    first = np.concatenate([[0], np.cumsum(size)])
    for group in groups:
        if len(group) == 1:
            continue
        own = [element[first[s]:first[s + 1]] for s in group]
        used, column, uses = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        line = np.repeat(np.arange(len(group)), size[group])
        line, column = line[uses[column] > 1], column[uses[column] > 1]
        column = np.unique(column, return_inverse=True)[1]
        shared = np.zeros((len(group), len(group)), np.float32)
        by_column = np.argsort(column, kind="stable")
        line, column = line[by_column], column[by_column]
        for k in range(0, int(column.max(initial=-1)) + 1, 1024):
            part = slice(*np.searchsorted(column, [k, k + 1024]))
            block = np.zeros((len(group), 1024), np.float32)
            block[line[part], column[part] - k] = 1
            shared += block @ block.T
        union = size[group][:, None] + size[group][None, :] - shared
        yield group, shared >= threshold * union - 1e-4


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, trees: int = 32,
                      recall: float = 0.9999, block_rows: int = 1500) -> DataFrame:
    """(doc_id, group_id, n_links) for every row of ``docs`` (doc_id, text).

    n_links is the number of other documents whose n-gram sets have a Jaccard similarity of
    ``threshold`` or more with the document's. group_id is the smallest doc_id that can be reached
    over such links. Texts without words have no links; their group is their own doc_id. See
    ``shingle_sets`` for words and short texts.

    Texts with equal sets are joined by a digest of the set and compared with others only once.
    Candidates of more than ``block_rows`` sets are compared block by block.
    """
    share_package(docs.sparkSession)
    length = prefix_length(threshold, trees, recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            keys, offsets = shingle_sets(piece.column("text"), n)
            found = branches(keys, offsets, trees, length)
            rows = np.flatnonzero(np.diff(offsets))
            sums = [np.add.reduceat(mix(keys, s), offsets[rows]) if len(rows) else np.zeros(0, np.uint64) for s in (1, 2)]
            ends = pa.array((np.arange(len(rows) + 1) * trees).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(rows)), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(ends, pa.array(found.ravel().view(np.int64)))],
                names=["doc_id", "digest", "check", "branches"])

    signed = checkpointed(texts.where("text is not null").mapInArrow(
        sign, f"doc_id {id_type}, digest long, check long, branches array<long>"))
    digest = ["digest", "check"]
    classes = signed.groupBy(*digest).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    classes = checkpointed(classes.where("rep is not null"))
    nodes = checkpointed(signed.join(classes.select(*digest, F.col("rep").alias("doc_id")), [*digest, "doc_id"], "left_semi")
                         .dropDuplicates(["doc_id"]).select("doc_id", "branches"))
    nodes = nodes.select("doc_id", F.posexplode("branches").alias("tree", "branch"))
    shared = checkpointed(nodes.groupBy("tree", "branch").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("docs")).where("first < last"))
    edges = (join_counted(nodes, shared, ["tree", "branch"], "docs")
             .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    candidates = checkpointed(connected_components(edges))
    parts = (candidates.groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
             .select("component", F.ceil(F.col("rows") / block_rows).cast("int").alias("parts")))
    candidates = (candidates.join(parts, "component").join(classes.select(F.col("rep").alias("node"), "copies"), "node")
                  .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
                  .withColumnRenamed("node", "doc_id"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            keys, offsets = shingle_sets(piece.column("text"), n)
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in sets_columns[:-1]), sets], names=sets_columns)

    sets_columns = ["component", "parts", "part", "doc_id", "copies", "shingles"]
    sets = (texts.join(candidates, "doc_id").dropDuplicates(["doc_id"]).select(*sets_columns[:-1], "text")
            .mapInArrow(collect_sets, f"component {id_type}, parts int, part int, doc_id {id_type}, copies long, shingles array<long>")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))

    def compare(rows: pa.Table) -> pa.Table:
        ids, copies = rows.column("doc_id"), rows.column("copies").to_numpy()
        part = rows.column("part").to_numpy()
        mixed = rows.column("i")[0] != rows.column("j")[0]
        flat = rows.column("shingles").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(np.asarray(flat.value_lengths()))])
        values = np.asarray(flat.flatten())
        links, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for group, similar in _similar([values[a:b] for a, b in zip(ends, ends[1:])], threshold):
            np.fill_diagonal(similar, False)
            if mixed:  # pairs of one part are counted where that part is alone
                similar &= part[group][:, None] != part[group][None, :]
            links[group] = similar @ copies[group]
            label = np.arange(len(group))
            while True:  # the least label in reach
                near = np.where(similar, label[None, :], len(group)).min(axis=1)
                new = np.minimum(label, near)
                new = np.minimum(new, new[new])
                if (new == label).all():
                    break
                label = new
            first[group] = group[label]
        return pa.table({"a": ids, "b": ids.take(pa.array(first)), "links": pa.array(links)})

    found = checkpointed(sets.groupBy("component", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}, links long"))
    groups = connected_components(found.select("a", "b").where("a != b"))
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = checkpointed(
        classes.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(*digest, "copies", F.coalesce("component", "rep").alias("group_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = join_counted(signed.select("doc_id", *digest), classes, digest, "copies").select("doc_id", "group_id", "n_links")
    worded = linked.select(F.col("doc_id").alias("_id"), "group_id", "n_links").dropDuplicates(["_id"])
    return (docs.select("doc_id").join(worded, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
