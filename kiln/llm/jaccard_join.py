"""Similarity join of documents on the Jaccard measure of their word n-grams.

Sets are joined by their size. A *light* set meets its partners through fixed-size
subsets: two sets that differ in one n-gram share the smaller set, so each set is
filed under itself and under every subset that lacks one n-gram. A *heavy* set
would need too many subsets. Its n-grams are dealt into parts by hash, and it is
filed in one inverted list for each of its d + 1 largest parts, d being the number
of n-grams in which linked sets may differ. Such sets agree in all parts but d, so
the largest part in which they agree is among the d + 1 largest of both. Small
parts, which unrelated texts share with any common passage, need no list. The
boundary is the size up to which subsets cost less than lists.

Scanning the lists then compares parity bitmaps of the sets, which never
overstate a difference, and keeps from each list a spanning forest of the pairs
that may be linked. These are compared n-gram by n-gram. A second scan takes
every pair that may still join two components, so no link is lost, while a group
of near copies never yields all of its pairs.

Equal sets are joined first, whatever their number. A null text or one without
words has an empty set and is linked with nothing. Rows that repeat an id belong
together only where their texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.llm.components import connected_components
from kiln.llm.id_filter import may_be_in
from kiln.session import shared_root
from kiln.sources.tables import read_table

#: Parts for each list that a set is filed in; more leave out more of the small parts.
PARTS_PER_LIST = 1.6
#: Cost of filing a set in one inverted list and scanning it, in subsets filed.
LIST_COST = 8
#: Sizes within this ratio share one number of parts.
CLASS_RATIO = 1.5
#: Sets that a task remembers having filed, so that it files copies once.
REMEMBERED = 200_000
#: Members of a list compared at once; longer lists are compared block by block.
BLOCK = 1024
#: Members of a long list, about so many, that are compared with all others in the first scan.
ANCHORS = 4

BASE = 0x100000001B3
INVERSE = pow(BASE, -1, 1 << 64)
IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def ngram_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; a shorter text is one n-gram.

    Words are runs of other signs than ASCII white space; A-Z are lower-cased.
    """
    parts = [text.encode().lower() + b"\n" for text in texts]
    flat = np.frombuffer(b"".join(parts), np.uint8)
    white = IS_WHITE[flat]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    rolling = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(flat)), out=rolling[1:])
    hashes = mix((rolling[ends] - rolling[starts]) * powers(INVERSE, len(flat) + 1)[starts])
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        width = min(words, last - first)
        total = np.zeros(last - first - width + 1 if width else 0, np.uint64)
        for i in range(width):
            total += mix(hashes[first + i:last - width + 1 + i], i + 1)
        sets.append(np.unique(mix(total, width)))
    return sets


class SizeAwareFiling:
    """Where sets are filed so that all pairs of at least ``percent`` similarity meet."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 0
        while self.differences(self.light + 1) <= 1 and \
                comb(self.light + 1, self.differences(self.light + 1)) <= LIST_COST * self.lists(self.light + 1):
            self.light += 1
        self.classes = [self.light + 1]

    def differences(self, smaller: int) -> int:
        """The most n-grams in which a set of this size and a larger linked one differ."""
        return smaller * (100 - self.percent) // self.percent

    def lists(self, smaller: int) -> int:
        return self.differences(smaller) + 1

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        size, found = len(ngrams), []
        scattered = mix(ngrams, 11)
        if size and self.percent * size <= 100 * self.light:
            whole = scattered.sum(dtype=np.uint64)
            found.append(mix(np.append(whole - scattered, whole), 12))
        while self.classes[-1] <= size:
            self.classes.append(int(self.classes[-1] * CLASS_RATIO) + 1)
        for number in range(np.searchsorted(self.classes, size, "right") - 1, -1, -1):
            largest = self.classes[number + 1] - 1  # of the smaller sets that this class serves
            if self.percent * size > 100 * largest:
                break
            lists = self.lists(largest)
            n = int(lists * PARTS_PER_LIST) + 1
            part = (ngrams % np.uint64(n)).astype(np.int64)
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, part, scattered)
            contents = mix(sums ^ mix(np.arange(n, dtype=np.uint64), 13 + number))
            found.append(contents[np.lexsort((contents, -np.bincount(part, minlength=n)))[:lists]])
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity(ngrams: np.ndarray) -> bytes:
    """Bits that flip with each n-gram; one to two for each, their number a power of two."""
    bits = max(64, 1 << (len(ngrams) - 1).bit_length())
    places = (mix(ngrams, 21) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, the longer ones folded to the shortest."""
    width = min(map(len, bitmaps))
    rows = np.empty((len(bitmaps), width), np.uint8)
    for i, bitmap in enumerate(bitmaps):
        row = np.frombuffer(bitmap, np.uint8)
        rows[i] = row if len(row) == width else np.bitwise_xor.reduce(row.reshape(-1, width))
    return rows.view(np.uint64)


def may_link(sizes: np.ndarray, maps: np.ndarray, row: int, percent: int) -> np.ndarray:
    """For one member how far each other stays within the allowed difference; negative if beyond."""
    differ = np.bitwise_count(maps ^ maps[row]).sum(1, dtype=np.int64)
    return (100 - percent) * (sizes + sizes[row]) - (100 + percent) * differ


def forest(sizes: np.ndarray, maps: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs that may be linked, of the most similar ones."""
    slack, parent = np.full(len(sizes), -1, np.int64), np.zeros(len(sizes), np.int64)
    outside = np.ones(len(sizes), bool)
    for _ in range(len(sizes)):
        row = int(np.where(outside, slack, -2).argmax())
        if slack[row] >= 0:
            yield int(parent[row]), row
        outside[row] = False
        near = may_link(sizes, maps, row, percent)
        better = near > slack
        slack[better], parent[better] = near[better], row


def across(sizes: np.ndarray, maps: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Every pair that may be linked and has different labels."""
    for row in range(len(sizes) - 1):
        if (labels[row + 1:] != labels[row]).any():
            near = (may_link(sizes, maps, row, percent) >= 0) & (labels != labels[row])
            yield from ((row, int(other)) for other in np.flatnonzero(near[row + 1:]) + row + 1)


def scan_lists(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of sets to compare, from the rows of inverted lists.

    ``lists`` has list (its id), members, node, size, bitmap, label and is_everywhere.
    A long list is compared in blocks: each member is in one of them, and in all if
    it is_everywhere. Without labels (null) each block gives a forest, otherwise all
    pairs across labels.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (lists.withColumn("block", F.explode(F.when(F.col("is_everywhere"), F.sequence(F.lit(0), blocks - 1))
                                                 .otherwise(F.array(own))))
             .select("list", "block", "node", "size", "bitmap", "label")
             .repartition("list", "block").sortWithinPartitions("list", "block", "node"))

    def compare(rows: pa.Table) -> tuple[list[int], list[int]]:
        key = np.stack([rows[name].to_numpy() for name in ("list", "block")])
        heads = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        nodes, sizes = rows["node"].to_numpy(), rows["size"].to_numpy()
        bitmaps = rows["bitmap"].to_pylist()
        labels = None if rows["label"].null_count else rows["label"].to_numpy()
        a, b = [], []
        for first, last in zip(heads.tolist(), [*heads[1:].tolist(), len(nodes)], strict=True):
            if last - first < 2 or (labels is not None and (labels[first:last] == labels[first]).all()):
                continue
            maps, own = same_width(bitmaps[first:last]), sizes[first:last]
            pairs = (forest(own, maps, percent) if labels is None
                     else across(own, maps, labels[first:last], percent))
            for x, y in pairs:
                a.append(nodes[first + x])
                b.append(nodes[first + y])
        return a, b

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # rows of the last list, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            if not rows.num_rows:
                continue
            last = np.ones(rows.num_rows, bool)
            for name in ("list", "block"):
                values = rows[name].to_numpy()
                last &= values == values[-1]
            cut = int(rows.num_rows - last.sum())
            kept = rows.slice(cut)
            if cut:
                yield pair_batch(*compare(rows.slice(0, cut)))
        if kept is not None:
            yield pair_batch(*compare(kept))

    return dealt.mapInArrow(scan, "a bigint, b bigint").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def pair_batch(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose n-gram sets (node, ngrams) reach the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("ngrams").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("ngrams").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (both.withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b"))


def signed(array: np.ndarray) -> np.ndarray:
    return array.view(np.int64)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and is_first of every document (doc_id, text).

    Documents whose sets of ``words``-grams have a Jaccard similarity of at least
    ``percent`` / 100 are linked; component_id is the smallest doc_id that links
    reach. is_first marks the document that can stand for its group: the one with
    the smallest doc_id and, among rows that repeat it, the smallest text_key.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", text_key().alias("text_key"))

    known: set[int] = set()  # each task starts with its own

    def filed(batch: pa.RecordBatch) -> pa.RecordBatch:
        filing, rows = SizeAwareFiling(percent), []
        if len(known) > REMEMBERED:
            known.clear()
        for ngrams in ngram_sets(texts_of(batch), words):
            node = int(signed(mix(ngrams, 31).sum(dtype=np.uint64, keepdims=True))[0])
            keys = filing.keys(ngrams if node not in known else ngrams[:0])
            known.add(node)
            rows.append((len(ngrams), node, signed(keys), parity(ngrams) if len(ngrams) else b""))
        sizes, nodes, keys, bitmaps = zip(*rows, strict=True) if rows else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
            names=["doc_id", "text_key", "size", "node", "keys", "bitmap"])

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(texts_of(batch), words)
        nodes = np.array([mix(ngrams, 31).sum(dtype=np.uint64) for ngrams in sets], np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array(signed(nodes)), pa.array([signed(ngrams) for ngrams in sets], pa.list_(pa.int64()))],
            names=["node", "ngrams"])

    filing = map_rows(docs, filed, "doc_id bigint, text_key bigint, size bigint, node bigint, keys array<bigint>, bitmap binary")
    every = filing.drop("keys").checkpoint()  # the keys take far more room than time
    same_key = Window.partitionBy("key")
    met = (filing.select("node", F.explode("keys").alias("key")).repartition("key").distinct()
           .select("node", F.count(F.lit(1)).over(same_key).alias("members"), F.bit_xor("node").over(same_key).alias("list"))
           .where("members > 1").distinct())  # linked sets meet in many lists with the same members
    about = every.where("size > 0").groupBy("node").agg(F.first("size").alias("size"), F.first("bitmap").alias("bitmap"),
                                                        F.min("doc_id").alias("doc_id"))
    lists = met.checkpoint()  # without bitmaps, which take most room once they are dealt by list
    # A few members of a long list meet all others, and so tie its blocks together.
    meets_all = F.pmod(F.xxhash64("node", "list"), "members") < ANCHORS
    unlabelled = lists.withColumn("label", F.lit(None).cast("bigint")).withColumn("is_everywhere", meets_all)
    pairs = scan_lists(unlabelled.join(about, "node"), percent).checkpoint()
    # The second scan can only find sets that have a pair here, so the others' n-grams are never needed.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Their documents are picked by a filter; the few others that pass it add sets that no pair asks for.
    ids = about.join(ends, "node", "left_semi").select("doc_id")
    sets = (map_rows(docs.where(may_be_in(ids, "doc_id", bits=25)).select("text"), hashed,
                     "node bigint, ngrams array<bigint>").dropDuplicates(["node"]).checkpoint())

    first = linked(pairs, sets, percent).checkpoint()
    labels = connected_components(first).checkpoint()
    labelled = (lists.join(labels.withColumnRenamed("component", "label"), "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    # Only lists that still hold several components can join any. Of two members in different
    # components, one at least is outside the list's largest, and those meet all others.
    mixed = (labelled.groupBy("list", "label").count().groupBy("list")
             .agg(F.count(F.lit(1)).alias("components"), F.max_by("label", "count").alias("largest")).where("components > 1"))
    rest = (labelled.join(mixed, "list").withColumn("is_everywhere", F.col("label") != F.col("largest"))
            .drop("components", "largest").join(about, "node"))
    second = linked(scan_lists(rest, percent), sets, percent).checkpoint()
    # Components stay as they are, each as one star, but for the few that these pairs tie together.
    groups = labels if second.isEmpty() else connected_components(labels.toDF("a", "b").union(second))

    joined = (every.select("doc_id", "text_key", "size", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    smallest = (joined.where("size > 0").groupBy("component")
                .agg(F.min(order).alias("first")))
    alone = F.col("first").isNull()
    return (joined.join(smallest, "component", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), "text_key",
                    (alone | order.eqNullSafe(F.col("first"))).alias("is_first")))


def text_key() -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64("text")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they are."""
    row = F.xxhash64("doc_id", "text_key").alias("row")
    groups = (similar_documents(docs, words, percent).groupBy(row)
              .agg(F.min("is_first").alias("is_first"), F.count(F.lit(1)).alias("copies")).checkpoint())
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"))
    # Most documents stand alone. Only texts that may have to go, or that repeat, are shuffled.
    is_open = may_be_in(groups.where("NOT is_first OR copies > 1"), "row", bits=25)
    unsure = (whole.select("*", row).where(is_open).join(groups.where("is_first"), "row", "left_semi")
              .dropDuplicates(["row", "doc_id", "text_key"]))
    return whole.select("*", row).where(~is_open).unionByName(unsure).select("doc.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
