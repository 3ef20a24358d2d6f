"""Account table I/O, quality checks and hashing against SQL and laws."""

from __future__ import annotations

import hashlib
import hmac
import os
import re

import pytest

from roster import schemas
from roster.operators import credentials as CR
from roster.operators import quality as Q
from roster.operators import sql
from roster.operators import changes as C
from roster.sources import accounts as A

from compare import assert_same

JOBS = [
    ("check_constraints", Q.check_constraints_job),
    ("invalid_password_hashes", Q.invalid_password_hashes_job),
    ("duplicate_usernames", Q.duplicate_usernames_job),
    ("email_case_collisions", Q.email_case_collisions_job),
    ("email_domain_counts", Q.email_domain_counts_job),
    ("identity_clusters", Q.identity_clusters_job),
    ("scan_users", A.scan_users_job),
    ("write_users", A.write_users_job),
    ("create_users", A.create_users_job),
    ("assign_ids", C.assign_ids_job),
]


def test_export_json_matches_sql(spark, tables):
    assert_same(A.export_users_json_job(spark, tables), tables, sql.load("export_users_json"), json_columns=("json",))


def test_create_users_makes_empty_table_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "accounts")
    assert A.create_users(spark, path) is True
    assert A.scan_users(spark, path).count() == 0
    assert A.scan_users(spark, path).schema == schemas.ACCOUNTS
    assert A.create_users(spark, path) is False


def test_write_users_refuses_the_folder_it_reads(spark, tables, scratch_dir):
    path = os.path.join(scratch_dir, "snapshot")
    users = A.accounts_table(spark, tables)
    A.write_users(users, path)
    with pytest.raises(ValueError):
        A.write_users(A.scan_users(spark, path), path, source=path)


def test_hashes_recompute_from_their_salt(spark, tables):
    rows = CR.hash_passwords_job(spark, tables).collect()
    reqs = {
        r["seq"]: r["password"]
        for r in CR.decode_bodies(
            CR.requests_of(CR.log_table(spark, tables), "register"), ("password",)
        )
        .filter("valid AND password IS NOT NULL")
        .collect()
    }
    assert {r["seq"] for r in rows} == set(reqs)
    for r in rows:
        method, salt, digest = r["password_hash"].split("$", 2)
        assert method == "sha256" and re.fullmatch(r"[A-Za-z0-9]{16}", salt)
        assert digest == hmac.new(salt.encode(), reqs[r["seq"]].encode(), hashlib.sha256).hexdigest()


def test_identity_clusters_follow_long_chains(spark):
    # Made-up accounts forming one path: neighbours share alternately a
    # username and an email (differing only in case and spaces); a second
    # pair stands alone and one account links to nobody.
    rows = [(i, f"user{i // 2}", f" Mail{(i + 1) // 2}@X.test ", "h") for i in range(1, 41)]
    rows += [(101, "solo", "a@b", "h"), (102, "solo", "c@d", "h"), (103, "", "e@f", "h"), (104, "", "g@h", "h")]
    users = spark.createDataFrame(rows, schemas.ACCOUNTS)
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in Q.identity_clusters(users).collect()}
    expected = {i: (1, 40) for i in range(1, 41)}
    expected.update({101: (101, 2), 102: (101, 2)})
    assert got == expected


def test_identity_clusters_follow_only_links_between_usernames(spark, monkeypatch):
    written, keep = [], Q.checkpoint
    monkeypatch.setattr(Q, "checkpoint", lambda df: written.append(keep(df)) or written[-1])
    users = spark.range(40).selectExpr("id", "concat('n', id % 4) AS username", "concat(id, '@x.example') AS email")
    sizes = {tuple(r) for r in Q.identity_clusters(users).select("cluster_id", "size").collect()}
    assert sizes == {(i, 10) for i in range(4)}
    assert len(written) == 3 and written[1].isEmpty()
