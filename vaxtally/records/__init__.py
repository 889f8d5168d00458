"""Record management: monthly archiving, deduplication, revisions, history and restated totals."""
