"""Login checks against their SQL statements."""

from __future__ import annotations

import hmac

import pytest

from roster import schemas
from roster.functions import passwords as P
from roster.operators import credentials as C
from roster.operators import sql

JOBS = [
    ("verify_logins", C.verify_logins_job),
    ("inactive_accounts", C.inactive_accounts_job),
    ("check_passwords", C.check_passwords_job),
]


def test_keyed_hash_equals_the_standard_one(spark):
    """Made-up keys: pad characters, control characters, other alphabets, and keys around the block size."""
    keys = ["", "6", "\\", "a6\\6", "\0\x7f\n", "\u00e96", "k" * 64, "k" * 65, "\u00e9" * 33]
    rows = spark.createDataFrame([(key, "p\u00e4ss") for key in keys], "k string, m string").repartition(2)
    for key, message, found in rows.select("k", "m", P.hmac_sha256_hex("k", "m")).collect():
        assert found == hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def test_logins_meet_the_accounts_once(spark):
    """Made-up accounts: the lowest id holds a shared email, and its password comes with it."""
    rows = [(2, "b", "x@example", "second"), (1, "a", "x@example", None), (None, "c", "y@example", "none")]
    users = spark.createDataFrame(rows, schemas.ACCOUNTS)
    found = C.login_accounts(users, spark.createDataFrame([("x@example",), ("y@example",), (None,)], "email string"))
    got = {r.email: (r.acct_id, r.stored) for r in found.collect()}
    assert got == {"x@example": (1, None), "y@example": (None, None), None: (None, None)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
