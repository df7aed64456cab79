"""DataFrame -> DataFrame operators: parsing, replay, keys, filters and reports."""
