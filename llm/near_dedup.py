"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its word shingles.  Documents with equal sets fall
into one class, and each class goes on as one row.  Every tree of the forest
sorts the classes by its own part of their signatures.  Neighbours there with
a long enough common prefix are candidates: the full depth in crowded
regions, one value less where a region is sparse.  Candidate chains join into
groups, and inside a group every link is decided on the full shingle sets.

Two documents with a similarity of 0.8 share the full prefix of at least one
tree with a probability of 1 - (1 - 0.8 ** 5) ** 36, that is all but 6 in
10 million such pairs, and more similar ones more surely.  Groups are
compared in blocks of bounded size, pair of blocks by pair of blocks, so no
task holds a whole large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import LINKED_VERTICES, Links, connected_components
from llm.tables import corpus_table, ship, stored
from llm.word_hashes import shingle_sets

TREES, DEPTH = 36, 5
#: Bits kept of each signature value in a tree's sort key.
VALUE_BITS = 11
#: Regions with at most this many rows are searched one value less deep.
SPARSE_ROWS = 16
#: Bytes of text in one block of a group.
BLOCK_BYTES = 16 << 20
#: Two sets are near duplicates from this share of their union on, in per cent.
SIMILARITY = 80
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20_240_501)
_FACTORS = _RANDOM.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)


def tree_keys(shingles: np.ndarray) -> np.ndarray:
    """Sort key of a non-empty shingle set in each tree: the tree's number, then its signature values' bits."""
    low = np.full(TREES * DEPTH, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 512):
        hashed = _FACTORS[:, None] * shingles[None, a : a + 512]
        hashed += _TERMS[:, None]
        low = np.minimum(low, hashed.min(axis=1))
    # the least of many hashes begins with zeros, so its bits are spread first
    values = (low * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - VALUE_BITS)
    shifts = np.arange(DEPTH - 1, -1, -1, dtype=np.uint64) * np.uint64(VALUE_BITS)
    trees = np.arange(TREES, dtype=np.uint64) << np.uint64(DEPTH * VALUE_BITS)
    return (trees | np.bitwise_or.reduce(values.reshape(TREES, DEPTH) << shifts, axis=1)).astype(np.int64)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(tree_keys(shingles) if len(shingles) else np.empty(0, dtype=np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    lists,
                ],
                ["doc_id", "n_bytes", "n_shingles", "digest", "keys"],
            )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between neighbours of sorted trees, and both ends of the task's rows with their keys.

    The ends let a region that spans several tasks be joined up.
    """

    def rows(a, b, key):
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "key": pa.array(key, pa.int64())})

    links, last = Links(), None
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = (batch.column(k).to_numpy() for k in range(2))
        if last is None:
            yield rows([ids[0]], [None], [keys[0]])
        else:
            keys, ids = np.append(last[0], keys), np.append(last[1], ids)
        region = keys >> VALUE_BITS
        starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        sparse = np.repeat(np.diff(np.append(starts, len(region))) <= SPARSE_ROWS, np.diff(np.append(starts, len(region))))
        near = (keys[1:] == keys[:-1]) | ((region[1:] == region[:-1]) & sparse[1:])
        for a, b in zip(ids[:-1][near].tolist(), ids[1:][near].tolist()):
            links.add(a, b)
        last = keys[-1], ids[-1]
        if len(links.parent) > LINKED_VERTICES:
            a, b = links.edges()
            yield rows(a, b, [None] * len(a))
            links = Links()
    if last is not None:
        a, b = links.edges()
        yield rows([*a, last[1]], [*b, None], [None] * len(a) + [last[0]])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def linked_sets(sets: list[np.ndarray], similarity: int) -> tuple[list[int], list[int]]:
    """Links that connect what all links between sorted, non-empty sets connect, each to the first set of its component.

    Two similar sets share one of their rarest values: at most 100 -
    ``similarity`` per cent of a set's values are missing in the other one, so
    a set's rarest values, one more than those, hold a common one.  Only sets
    that meet there are compared.  A set is compared unless a link to a
    compared one is known.  Then only links between two such sets can be
    missing, so those outside the largest component are compared as well.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(n), sizes)
    _, code, holding = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(holding), dtype=np.int64)
    rarity[np.argsort(holding, kind="stable")] = np.arange(len(holding))
    code = rarity[code]
    code = code[np.lexsort((code, owners))]  # of each set, the rarest values first
    rare = _spans(firsts, sizes - -(-sizes * similarity // 100) + 1)
    order = rare[np.argsort(code[rare], kind="stable")]
    meeting, starts, counts = np.unique(code[order], return_index=True, return_counts=True)
    links, marked = Links(), np.zeros(len(holding), dtype=bool)
    compared, known = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)

    def compare(i: int) -> None:
        own = code[firsts[i] : firsts[i] + sizes[i]]
        at = np.searchsorted(meeting, own[: sizes[i] - -(-sizes[i] * similarity // 100) + 1])
        others = np.unique(owners[order[_spans(starts[at], counts[at])]])
        marked[own] = True
        common = np.add.reduceat(marked[code[_spans(firsts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        near = others[100 * common >= similarity * (sizes[i] + sizes[others] - common)]
        near = near[near != i]
        compared[i] = True
        known[near] = True
        for j in near.tolist():
            links.add(i, j)

    for i in range(n):
        if not known[i]:
            compare(i)
    roots = np.array([links.root(i) for i in range(n)])
    largest = np.bincount(roots).argmax()
    for i in np.flatnonzero(~compared & (roots != largest)).tolist():
        compare(i)
    return links.edges()


def _confirm(shingle_words: int, similarity: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), shingle_words))
        a, b = (np.array(ends, dtype=np.int64) for ends in linked_sets(sets, similarity))
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Components of documents linked by a shingle similarity of ``similarity`` per cent or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id = component_id), one row per input row.
    Words are runs without ASCII white space, A-Z folded to a-z.  A text with
    fewer words than a shingle is one shingle; a null text or one without
    words has none, is linked with nothing and stays.  A row without a doc_id
    joins the component of rows with an equal text; if all of these lack one,
    it is linked with nothing and stays.  Rows repeated whole carry the same
    answer.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    ship(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketches = stored(
        texts.mapInArrow(
            _sketches(shingle_words), "doc_id long, n_bytes long, n_shingles long, digest binary, keys array<long>"
        ),
        "sketches",
    )
    filled = sketches.filter("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("id"))
    heads = filled.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    groups = connected_components(_candidates(heads))
    links = connected_components(_confirmed(texts, groups, heads, shingle_words, similarity))
    components = classes.join(links, "id", "left").select("digest", F.coalesce("root", "id").alias("component_id"))
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def _candidates(heads: DataFrame) -> DataFrame:
    """Edges (a, b) that join all classes of each region of the forest."""
    trees = heads.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    ordered = trees.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = stored(ordered.mapInArrow(_neighbours, "a long, b long, key long"), "neighbours")
    ends = found.filter("key IS NOT NULL").select("key", "a")
    ends = ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b")
    return found.filter("b IS NOT NULL").select("a", "b").union(ends)


def _confirmed(texts: DataFrame, groups: DataFrame, heads: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links (a, b) between classes of one group, decided on their full shingle sets.

    A group over the block size is cut into parts, and each pair of parts is compared in a task of its own.
    """
    sized = groups.join(heads.select(F.col("doc_id").alias("id"), "n_bytes"), "id")
    parts = sized.groupBy("root").agg(F.ceil(F.sum("n_bytes") / BLOCK_BYTES).alias("parts"))
    members = stored(
        sized.join(parts, "root").select("id", "root", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part")), "groups"
    )
    pairs = F.expr(
        "if(parts = 1, array(struct(part AS i, part AS j)), transform(filter(sequence(0, parts - 1), o -> o != part), "
        "o -> struct(least(o, part) AS i, greatest(o, part) AS j)))"
    )
    return (
        texts.withColumnRenamed("doc_id", "id")
        .join(members.hint("merge"), "id")  # the same plan for every number of members
        .select("id", "text", "root", F.inline(pairs))
        .groupBy("root", "i", "j")
        .applyInArrow(_confirm(shingle_words, similarity), "a long, b long")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of four words."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=4)
