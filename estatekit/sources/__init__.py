"""Sources and sinks: seeds, landed CSV snapshots, Parquet tables and views."""
