"""Data quality audits of the source and activity tables: unparseable, dropped, orphaned and excluded records."""
