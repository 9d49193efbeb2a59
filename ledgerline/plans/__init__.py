"""Jobs that combine operators and sinks: batch ingest, run-by-run ingest, repair."""
