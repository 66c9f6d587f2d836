"""fabula: labelled-text analytics on Spark.

Profile and clean a labelled corpus, split it reproducibly, build TF-IDF and
sequence features, train and apply linear classifiers, evaluate and explain
them, and describe topics and sentiment per label.  Every operator is a
function from Spark ``Column`` to ``Column`` or from ``DataFrame`` to
``DataFrame``; models are tables, so scoring and explanation are ordinary
distributed queries.
"""

__version__ = "0.1.0"
