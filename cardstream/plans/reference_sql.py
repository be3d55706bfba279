"""Reference SQL (DuckDB dialect) for the batch reports, used to test them.

Each ``sql/<name>.sql`` states in plain SQL what the report of that name
returns, over views named like the tables (``card_messages``, ...).  Texts
that read decoded transactions get the shared prefix ``sql/transactions.sql``,
which decodes and enriches the messages once.  Wall-clock columns
(``processing_time``, ``analysis_timestamp``) are left out of the texts.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PREFIX_NAME = "transactions"
_USES_PREFIX = re.compile(r"\b(txns|decoded|timed|msgs|dated)\b")


def names() -> list[str]:
    """Reports that have a reference text."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX_NAME)


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if _USES_PREFIX.search(body):
        prefix = (SQL_DIR / f"{PREFIX_NAME}.sql").read_text()
        return prefix + "\n" + body
    return body
