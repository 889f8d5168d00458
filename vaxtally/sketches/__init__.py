"""Approximate aggregations using fixed-size mergeable sketches, and audit sampling."""
