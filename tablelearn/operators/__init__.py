"""DataFrame operators for preparing, encoding and evaluating data. They take column names and are table-agnostic."""
