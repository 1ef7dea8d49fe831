"""Scans and sinks: hub tables, raw feeds (CSV), round configurations (JSON), metadata documents (YAML),
forecast submissions and their partitioned store, task rules, truth snapshots and exports."""
