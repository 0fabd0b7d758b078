"""Jobs that write tables: refresh, copy, audit, exports, quarantines, backfill."""
