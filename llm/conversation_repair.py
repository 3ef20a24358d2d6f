"""Cheapest repairs of conversations, with an audit string that tells each edit.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Every turn is kept, given another
role or deleted, and empty turns may be inserted; a dynamic programme over the
role of the last turn finds the cheapest edits.  Its audit strings share what
they begin with: each is a node that links to the string without the last
edit, and to shorter ones in steps of powers of two.  Of equally cheap edits
the least string wins, and a search for the longest common prefix over these
links and their rolling hashes decides which that is.

Conversations are read as a stream of sorted rows.  Each programme state
carries a running digest of its repaired text, so texts are never gathered;
a task holds a few hundred bytes for each turn of one conversation at a time.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.tables import ship

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SENTENCE_ENDS = b".!?"
#: Pairs of role initials that may follow each other.
LEGAL_PAIRS = {(b"s", b"u"), (b"u", b"a"), (b"a", b"u")}
#: Rows sent from a worker at a time.
BATCH_ROWS = 1000

# Programme states: nothing yet, or the role of the last turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {
    b"s": {_NOTHING: _SYSTEM},
    b"u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    b"a": {_USER: _ASSISTANT},
}
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: b"user", _ASSISTANT: b"assistant"}
#: Two inserted turns and a deleted one lead from a user or assistant state to wherever another state leads.
_HOPELESS = 2 * INSERT_COST + DELETE_COST

_MODULUS = (1 << 61) - 1
_BASE = 0x1B873593CC9E2D51 % _MODULUS

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class AuditStrings:
    """Strings as numbered nodes; longer ones link to what they begin with.  Node 0 is the empty string."""

    def __init__(self):
        self.last, self.length, self.hashed = bytearray(1), array("q", [0]), array("q", [0])
        self.links: list[tuple[int, ...]] = [()]

    def grow(self, node: int, edit: str) -> int:
        length = self.length[node] + 1
        links, step = [node], 1
        while not length & (2 * step - 1):  # node `length - step` links 2 ** k back for each k up to here
            links.append(self.links[links[-1]][len(links) - 1])
            step *= 2
        self.last.append(ord(edit))
        self.length.append(length)
        self.hashed.append((self.hashed[node] * _BASE + ord(edit)) % _MODULUS)
        self.links.append(tuple(links))
        return len(self.links) - 1

    def _prefix(self, node: int, length: int) -> int:
        while self.length[node] > length:
            k = len(self.links[node]) - 1
            while self.length[node] - (1 << k) < length:
                k -= 1
            node = self.links[node][k]
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are verified edit by edit."""
        if self.hashed[a] != self.hashed[b]:
            return False
        while a != b:
            if self.last[a] != self.last[b]:
                return False
            a, b = self.links[a][0], self.links[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before ``b``."""
        shortest = min(self.length[a], self.length[b])
        x, y = self._prefix(a, shortest), self._prefix(b, shortest)
        if self.equal(x, y):
            return self.length[a] < self.length[b]
        while True:  # go back as far as the strings differ
            for p, q in zip(reversed(self.links[x]), reversed(self.links[y])):
                if not self.equal(p, q):
                    x, y = p, q
                    break
            else:
                return self.last[x] < self.last[y]

    def text(self, node: int) -> str:
        edits = bytearray()
        while node:
            edits.append(self.last[node])
            node = self.links[node][0]
        return edits[::-1].decode()


class _Repair:
    """One conversation: the cheapest edits that lead to each state, and what was found in its rows."""

    def __init__(self):
        self.audits = AuditStrings()
        # per state: cost, audit string, digest of the repaired text, and parts of that text yet to be digested
        self.states = {_NOTHING: (0, 0, hashlib.sha256(), ())}
        self.first_turn = self.last_turn = self.initial = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def _edit(self, found: dict, before: int, edit: str, price: int, after: int, role: bytes = b"", text: bytes = b"") -> None:
        """Go from one state to another by an edit, unless ``found`` knows a better way there."""
        cost, node, digest, _ = self.states[before]
        cost += price
        known = found.get(after)
        if known is not None and known[0] < cost:
            return
        node = self.audits.grow(node, edit)
        if known is None or cost < known[0] or self.audits.less(node, known[1]):
            turn = () if edit == DELETE else (b"" if before == _NOTHING else b"\n", role, b":", text)
            found[after] = (cost, node, digest, turn)

    def _settle(self, found: dict) -> None:
        """Go on with the states that can still win."""
        limit = min((found[s][0] for s in (_USER, _ASSISTANT) if s in found), default=0) + _HOPELESS
        hopeful = _USER in found or _ASSISTANT in found
        self.states = {}
        for state, (cost, node, digest, turn) in found.items():
            if hopeful and cost > limit:
                continue
            if turn:
                digest = digest.copy()
                for part in turn:
                    digest.update(part)
            self.states[state] = (cost, node, digest, ())

    def _insert(self) -> None:
        for _ in range(2):  # a third inserted turn would only repeat the first
            found = dict(self.states)
            for before in self.states:
                self._edit(found, before, INSERT, INSERT_COST, _NEXT[before], _ROLES[_NEXT[before]])
            self._settle(found)

    def add(self, turn: int | None, role: bytes, text: bytes, repeated: bool) -> None:
        """Take the next row; ``repeated`` tells that its role and text were seen earlier."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        self.illegal += self.initial is not None and (self.initial, initial) not in LEGAL_PAIRS
        self.initial = initial
        end = text.rstrip(WHITE_SPACE)[-1:]
        usable = bool(end) and not repeated
        truncated = usable and end not in SENTENCE_ENDS
        self.blank += not end
        self.duplicate += bool(end) and repeated
        self.truncated += truncated

        self._insert()
        found = {}
        for before in self.states:
            self._edit(found, before, DELETE, DELETE_COST, before)
            if usable:
                price = TRUNCATED_COST * truncated
                kept, other = _KEPT.get(initial, {}).get(before), _NEXT[before]
                if kept is not None:
                    self._edit(found, before, KEEP, price, kept, role, text)
                self._edit(found, before, REROLE, price + REROLE_COST, other, _ROLES[other], text)
        self._settle(found)

    def row(self, conv_id: int | None) -> dict:
        self._insert()
        best = None
        for state in (_NOTHING, _ASSISTANT):
            end = self.states.get(state)
            if end and (best is None or end[0] < best[0] or (end[0] == best[0] and self.audits.less(end[1], best[1]))):
                best = end
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {
            "conv_id": conv_id, "gaps": min(gaps, (1 << 63) - 1), "blank": self.blank, "duplicate": self.duplicate,
            "truncated": self.truncated, "illegal": self.illegal, "cost": best[0],
            "audit": self.audits.text(best[1]), "repaired_sha256": best[2].hexdigest(),
        }


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in RESULT.split(", ")])
    done, repair, current = [], None, None
    for batch in batches:
        for conv_id, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv_id != current:
                if repair is not None:
                    done.append(repair.row(current))
                repair, current = _Repair(), conv_id
                if len(done) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
            if role is not None:
                repair.add(turn, role, text, repeated)
    if repair is not None:
        done.append(repair.row(current))
    yield pa.RecordBatch.from_pylist(done, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are read in the order of turn (nulls first), role and text.  A null
    role or text counts as empty, and rows with a null conv_id form a
    conversation of their own.  ``conversations`` may name further conv_ids,
    which get a row although they have no turns.  Without rows there is no
    result.

    Returns per conversation: gaps (turn numbers missing between the first and
    the last), then counts of its first faults: blank (no visible character),
    duplicate (role and text seen earlier, so also rows repeated whole) and
    truncated (no sentence end at the end of the text); illegal (neighbouring
    turns whose roles may not follow each other), cost, audit (one letter an
    edit: keep, rerole, delete, insert) and repaired_sha256 (the repaired
    ``role:text`` lines).  Blank and duplicate turns are always deleted.
    """
    ship(turns.sparkSession)
    rows = turns.select(
        "conv_id", "turn", *(F.encode(F.coalesce(c, F.lit("")), "UTF-8").alias(c) for c in ("role", "text"))
    )
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    # one shuffle, then two sorts within its partitions: equal turns side by side, and turns in order
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, RESULT)
