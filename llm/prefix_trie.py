"""Shared beginnings of conversations, as the nodes of a prefix tree.

Identical conversations collapse into one weighted sequence each.  Sequences
that are a proper prefix of another go by an anti-join, and the rest are the
leaves.  Every prefix of every sequence then carries that sequence's weight
to its node, so each node is one aggregated row and no tree is ever walked.

A text takes part as the digest of its turn and its number of words.  Word
sums over a whole subtree come from sums along each sequence: a sequence owns
the nodes whose smallest member it holds, which are the last ones on its path,
so a sequence counts each node of its own once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import ship, stored

#: Rows sent from a worker at a time.
BATCH_ROWS = 10_000
#: The prefix without turns, which every conversation begins with.
ROOT = hashlib.sha256().digest()

_PREFIXES = "conv_id long, depth long, parent binary, prefix binary, words long, words_before long, complete boolean"
_ENDS = "sequence binary, ends_sha256 string"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of every conversation, the empty one included, from turns in order."""
    types = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in _PREFIXES.split(", "))])
    done, last = [], None

    def take() -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for conv_id, turn_digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if last is None or last[0] != conv_id:
                if last is not None:
                    done.append((*last, True))
                last = (conv_id, 0, None, ROOT, 0, 0)
            if turn_digest is not None:
                done.append((*last, False))
                _, depth, _, prefix, own, before = last
                last = (conv_id, depth + 1, prefix, hashlib.sha256(prefix + turn_digest).digest(), words, before + own)
            if len(done) >= BATCH_ROWS:
                yield take()
                done = []
    if last is not None:
        done.append((*last, True))
    yield take()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the comma-joined conv_ids of each sequence, from rows in order."""
    schema = pa.schema([("sequence", pa.binary()), ("ends_sha256", pa.string())])
    done, current, digest = [], None, None
    for batch in batches:
        for sequence, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if sequence != current:
                if digest is not None:
                    done.append({"sequence": current, "ends_sha256": digest.hexdigest()})
                current, digest = sequence, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        if len(done) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if digest is not None:
        done.append({"sequence": current, "ends_sha256": digest.hexdigest()})
    yield pa.RecordBatch.from_pylist(done, schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that conversations begin with.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are read in the order of turn (nulls first); those of one turn number
    follow each other in a fixed order of their contents.  A null role or text
    counts as empty.  Rows without a conv_id belong to no conversation.
    ``conversations`` may name further conv_ids, which count as conversations
    without turns.  Without any conversation there are no nodes.

    Returns conv_id (the smallest that begins with the node's turns), depth
    (turns), parent_conv_id (null at the root), n_convs, n_children, n_leaves
    (childless nodes in the subtree, the node included), saved_tokens (words
    that need no second reading when each node is read once: the sum over the
    subtree of each last text's words, once for every conversation but the
    first) and ends_sha256 (digest of the ascending conv_ids that end here).
    """
    ship(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    light = turns.select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        light = light.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = light.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    prefixes = stored(ordered.mapInArrow(_prefixes, _PREFIXES), "prefixes")

    complete = prefixes.filter("complete").select("conv_id", F.col("prefix").alias("sequence"), (F.col("words_before") + F.col("words")).alias("total"))
    sequences = complete.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total")
    )
    paths = stored(prefixes.join(sequences.hint("merge"), "conv_id"), "paths")  # of one conversation per sequence

    proper = paths.select(F.col("parent").alias("sequence")).distinct()
    leaves = paths.filter("complete").join(proper.hint("merge"), "sequence", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = paths.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.first("words_before").alias("words_before"))
    owned = owners.groupBy("conv_id").agg(F.min("words_before").alias("owned_before"))

    # words from here to the sequence's end, for each of its conversations; less those of owned nodes, once
    onward = F.col("weight") * (F.col("total") - F.col("words_before"))
    once = F.col("total") - F.greatest("words_before", F.coalesce("owned_before", "total"))
    nodes = (
        paths.join(owned.hint("merge"), "conv_id", "left")
        .join(leaves.hint("merge"), "conv_id", "left")
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(onward - once).alias("saved_tokens"),
        )
    )
    nodes = stored(nodes, "nodes")

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = complete.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    ends = ends.mapInArrow(_ends, _ENDS).withColumnRenamed("sequence", "prefix")
    return (
        nodes.join(children.hint("merge"), "prefix", "left")
        .join(ends.hint("merge"), "prefix", "left")
        .join(parents.hint("merge"), "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
