"""Jobs that combine operators with the stored tables: ingest, maintenance
and the entry points that run a job over a folder of raw deliveries."""
