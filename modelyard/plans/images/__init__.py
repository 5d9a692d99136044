"""Image dataset jobs: ingestion, transforms and network training."""
