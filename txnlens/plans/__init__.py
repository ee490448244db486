"""End-to-end batch jobs (``jobs``) and the named queries over a folder of tables (``queries``)."""
