"""Sources and sinks: the JDBC export round trip and the shared-folder layout."""

from __future__ import annotations

from datetime import datetime, timezone
from orderlens.sources.tables import job_dir, shared_dir

DDL = ("event_id string, event_timestamp timestamp, product string, category string, status string, "
       "total_amount decimal(12,2), ingested_at timestamp")


def test_job_folders_live_under_the_shared_folder(spark):
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
