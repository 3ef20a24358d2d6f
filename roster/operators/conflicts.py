"""Which requests may take a username or an email, as if one came after the other.

A request is refused when another account holds what it asks for at that
moment, and an accepted one changes what is held from then on.  So a verdict
can depend on every earlier one.  A round of joins and windows settles all
requests whose verdict is the same whatever becomes of the open ones: refused
when an account holds the value for certain, accepted when none possibly does.
On a log of many accounts this leaves few.  Once the open requests and all
that they can depend on are at most ``SERIAL_ROWS`` rows, one task goes through
them in order; a longer chain of conflicts then needs no more rounds.  As long
as there are more, another round follows, and each settles at least the first
open request.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster.session import ship_package
from roster.sources.storage import stored

#: When the starting table's values came to be held: before every request.
START = -(2**62)
_NEVER = 2**62
#: At most this many rows, of some 100 bytes, are gone through in one task.
SERIAL_ROWS = 1_000_000
#: Requests for one value are summed up in about this many spans, so that a hot value spreads over tasks.
SPANS = 1000

MOVES = "seq long, account string, kind string, ask string, sets boolean, value string, certain boolean"


def move(account: Column, kind: str, ask: Column, sets: Column, value: Column, certain: Column, seq: str = "seq") -> list[Column]:
    """Columns of one move: ``account`` asks for a value of ``kind``, and if accepted sets its own."""
    columns = {"account": account.cast("string"), "kind": F.lit(kind), "ask": ask, "sets": sets, "value": value, "certain": certain}
    return [F.col(seq).cast("long").alias("seq"), *(column.alias(name) for name, column in columns.items())]


def _totals_before(rows: DataFrame, width: int) -> DataFrame:
    """Add the sums of ``sure`` and ``maybe`` over earlier rows of the same kind and value."""
    rows = rows.withColumn("span", F.floor(F.col("at") / width))
    spans = rows.groupBy("kind", "value", "span").agg(F.sum("sure").alias("sure"), F.sum("maybe").alias("maybe"))
    earlier = Window.partitionBy("kind", "value").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("kind", "value", "span", *(F.sum(c).over(earlier).alias(f"{c}_carried") for c in ("sure", "maybe")))
    within = Window.partitionBy("kind", "value", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *(F.sum(c).over(within).alias(f"{c}_within") for c in ("sure", "maybe")))
    total = lambda c: (F.coalesce(f"{c}_within", F.lit(0)) + F.coalesce(f"{c}_carried", F.lit(0))).alias(f"{c}_before")
    return rows.join(carried, ["kind", "value", "span"]).select(*rows.columns, total("sure"), total("maybe"))


def _verdicts(moves: DataFrame, width: int) -> DataFrame:
    """``accepted`` of each open request, null where that depends on other open ones."""
    own = Window.partitionBy("kind", "account").orderBy("seq", "value")
    # Read backwards: a frame that ends at the last row is gone through again for every row.
    later = Window.partitionBy("kind", "account").orderBy(F.desc("seq"), F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    held = moves.filter("sets").select(
        "*",
        F.lead("seq").over(own).alias("next"),
        F.min(F.when(F.col("certain"), F.col("seq"))).over(later).alias("next_certain"),
        (F.lag("certain").over(own) & (F.lag("value").over(own) == F.col("ask"))).alias("own_sure"),
        F.sum(F.col("certain").cast("int")).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    # what an account itself may hold: equal values since its last certain one
    same = Window.partitionBy("kind", "account", "run", "value").orderBy("seq")
    held = held.withColumn("own_maybe", F.row_number().over(same) - 1)
    sure = F.col("certain").cast("int")
    zero, none = F.lit(0), F.lit(None).cast("long")
    events = held.filter("value IS NOT NULL").select(
        "kind",
        "value",
        F.inline(
            F.array(
                F.struct(F.col("seq").alias("at"), sure.alias("sure"), F.lit(1).alias("maybe")),
                F.struct(F.coalesce("next", F.lit(_NEVER)).alias("at"), (-sure).alias("sure"), zero.alias("maybe")),
                F.struct(F.coalesce("next_certain", F.lit(_NEVER)).alias("at"), zero.alias("sure"), F.lit(-1).alias("maybe")),
            )
        ),
        none.alias("seq"),
    )
    asks = moves.filter("ask IS NOT NULL AND NOT certain").select("kind", F.col("ask").alias("value"), F.col("seq").alias("at"), zero.alias("sure"), zero.alias("maybe"), "seq")
    counted = _totals_before(events.unionByName(asks), width).filter("seq IS NOT NULL")
    counted = counted.join(held.filter("NOT certain").select("seq", "kind", "own_sure", "own_maybe"), ["seq", "kind"], "left")
    others = lambda c, own: F.max(F.col(f"{c}_before") > F.coalesce(own, zero))
    return counted.groupBy("seq").agg(
        F.when(others("sure", F.col("own_sure").cast("int")), False)
        .when(~others("maybe", F.col("own_maybe")), True)
        .alias("accepted")
    )


def _in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts of open requests, from all moves that matter to them in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    holders, holds, verdicts = defaultdict(set), {}, []
    for seq, moves in groupby(rows, key=lambda row: row[0]):
        moves = list(moves)
        accepted = all(holders[kind, ask] <= {account} for _, account, kind, ask, _, _, certain in moves if ask is not None and not certain)
        if not moves[0][-1]:
            verdicts.append((seq, accepted))
        for _, account, kind, _, sets, value, _ in moves if accepted else ():
            if sets:
                holders[kind, holds.get((kind, account))].discard(account)
                holds[kind, account] = value
                if value is not None:
                    holders[kind, value].add(account)
    seqs, accepted = zip(*verdicts) if verdicts else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(accepted, pa.bool_())], ["seq", "accepted"])


def settle(moves: DataFrame) -> DataFrame:
    """``seq`` and ``accepted`` of every request that asks for a value.

    ``moves`` has the columns of ``MOVES``, one row per request and kind of
    value: the account asks for ``ask`` (null: for nothing) and, if all asks of
    the request are granted, holds ``value`` from then on (if ``sets``; a null
    value gives up the old one).  ``certain`` rows need no verdict, such as what
    the starting table holds.  Requests have a ``seq`` of their own above
    ``START``, and an account never asks against itself.
    """
    ship_package(moves.sparkSession)
    moves = stored(moves, "moves")
    first, last = moves.filter(F.col("seq") > START).agg(F.min("seq"), F.max("seq")).first()
    width = (last - first) // SPANS + 1 if first is not None else 1
    settled = []
    while True:
        verdicts = stored(_verdicts(moves, width), "verdicts")
        settled.append(verdicts.filter("accepted IS NOT NULL"))
        if verdicts.filter("accepted IS NULL").isEmpty():
            break
        moves = moves.join(verdicts, "seq", "left").filter("coalesce(accepted, true)")
        moves = stored(moves.withColumn("certain", F.expr("certain OR accepted IS NOT NULL")).drop("accepted"), "moves")
        open_moves = moves.filter("NOT certain")
        asked = open_moves.select("kind", F.col("ask").alias("value"))
        known = moves.filter("certain AND sets")
        concerned = moves.filter("sets").join(asked, ["kind", "value"], "left_semi").select("kind", "account")
        rest = open_moves.unionByName(known.join(concerned, ["kind", "account"], "left_semi").select(*moves.columns))
        if rest.count() <= SERIAL_ROWS:
            columns = [c.split()[0] for c in MOVES.split(", ")]
            in_turn = rest.select(*columns).repartition(1).sortWithinPartitions("seq", "kind", "account")
            settled.append(stored(in_turn.mapInArrow(_in_turn, "seq long, accepted boolean"), "verdicts"))
            break
    out = settled[0]
    for verdicts in settled[1:]:
        out = out.unionByName(verdicts)
    return out
