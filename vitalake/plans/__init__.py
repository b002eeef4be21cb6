"""Jobs: ingest, curate, model and report, each a Spark plan over feed tables or lake tables."""
