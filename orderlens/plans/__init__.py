"""Named jobs over a folder of tables.

Each job takes ``(spark, tables)``, where ``tables`` is the folder holding
``<name>.parquet`` for each input table, plus keyword parameters, and
returns a DataFrame.  Where a job's result can be stated in SQL, a file
``<job>.sql`` beside its module states it for DuckDB over the same tables;
the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(job: str) -> str:
    """The SQL that states what ``job`` returns, for a DuckDB check."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
