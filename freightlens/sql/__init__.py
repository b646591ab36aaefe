"""DuckDB SQL stating what some jobs return, used to test the Spark jobs.

Each ``<job>.sql`` file sits beside the operator module that computes the job and reads
the landed tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    root = resources.files("freightlens")
    for folder in ("operators", "plans"):
        for f in root.joinpath(folder).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
