"""Jobs that build the data lake: company universe, ingestion, silver, gold and warehouse."""
