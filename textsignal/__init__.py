"""textsignal: does the writing of timestamped posts carry a signal about
a market series' daily direction?

Spark-native jobs to ingest post archives and daily prices, label posts by
an as-of join, turn text into style, bag-of-words, cluster and SVD
features, summarise activity, and train, tune, combine and evaluate
classifiers.
"""

__version__ = "0.1.0"
