"""Generic DataFrame operators that Spark lacks. They depend on column names rather than specific tables."""
