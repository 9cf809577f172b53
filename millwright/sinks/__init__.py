"""Output sinks: the warehouse, CSV directories, the catalog and relational databases."""
