"""Models, analyses, ingest, publication and incremental maintenance as DataFrame plans."""
