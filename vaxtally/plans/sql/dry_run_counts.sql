SELECT *, true AS dry_run FROM (${plans/document_counts})
