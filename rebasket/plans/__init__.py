"""Multi-stage pipelines that persist each stage before starting the next."""
