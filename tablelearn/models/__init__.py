"""Models fitted by Spark jobs. Rows stay on the executors; only parameters and aggregates are exchanged."""
