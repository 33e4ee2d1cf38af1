"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each statement reads the raw tables registered as views under their own
names. The cleansing rules are stated once, as common table expressions in
``operators/cleansed_tables.sql``; every job with a reference has its own
``<job>.sql`` beside the module that implements it. ``reference_sql`` joins the
two into complete statements.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
RAW_TABLES = ("payers", "drugs", "prescribers", "patients", "claims", "claims_delta", "dispensing_events", "feed_landings")


def _statements() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in ("operators", "plans", "streaming"):
        for path in sorted((HERE / folder).glob("*.sql")):
            if path.stem != "cleansed_tables":
                found[path.stem] = path
    return found


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB statement over the raw table views."""
    ctes = (HERE / "operators" / "cleansed_tables.sql").read_text()
    body = "\n".join(line for line in ctes.splitlines() if not line.startswith("--"))
    return {
        name: f"WITH {body}\nSELECT * FROM (\n{path.read_text().strip()}\n) AS result"
        for name, path in _statements().items()
    }
