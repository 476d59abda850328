"""Random forests and boosted trees, trained on histograms aggregated by Spark.

MLlib's trees do not meet these jobs' requirements: they are limited to depth 30, must fit in a single process, do not
expose their bootstrap samples, bin every indicator of a sparse block, reject missing values and do not support
multiclass boosting.
"""
