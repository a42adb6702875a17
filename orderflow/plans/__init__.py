"""Jobs over a folder of order tables: batch jobs and streaming runs."""
