"""DuckDB SQL that states what some jobs return, one file per job.

Each file reads the stored tables as views under their own names.  The
files document the jobs' results in plain SQL and serve as their test
oracle.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
