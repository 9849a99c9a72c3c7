"""Source schemas, bronze readers, landed-file parsing and the table store."""
