"""Sources and sinks for the programme's tables: files, catalogs and databases."""
