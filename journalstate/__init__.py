"""Spark jobs for keyed waybill tables whose rows carry packed event journals.

The package derives each waybill's delivery status and status time from its
journal, anchors and stored values, refreshes whole tables, copies populated
column families between tables, merges raw cell change logs, and audits and
profiles all of it.  Every operator is a DataFrame transformation built from
Spark's own column functions, so Catalyst plans it and the work stays in the
JVM.

Layout:

* ``rules``      the configurable status rules (codes, markers, ageing limit).
* ``functions``  column expressions: missing values, journal search, status.
* ``sources``    table schemas, readers and run storage locations.
* ``operators``  DataFrame to DataFrame transformations.
* ``plans``      jobs that write tables: refresh, copy, audit, backfill.
* ``streaming``  Structured Streaming versions of the cell merge jobs.
* ``jobs``       one function per report or job, taking a folder of tables.
"""

from journalstate.rules import StatusRules, rules_from_status_codes

__all__ = ["StatusRules", "rules_from_status_codes"]
