"""End-to-end jobs composed from the operators, and the catalog of named queries."""
