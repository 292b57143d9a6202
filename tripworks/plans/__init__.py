"""Trip warehouse models, loaders, ingest and reports, composed from operators."""
