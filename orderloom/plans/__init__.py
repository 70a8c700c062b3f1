"""The batch jobs, from ingest to the star schema, and the tables that they build."""
