"""Data profiling jobs: summary statistics, data quality, rates and distributions."""
