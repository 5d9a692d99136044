"""Feature preparation jobs: loading, encoding, scaling, splitting and sampling."""
