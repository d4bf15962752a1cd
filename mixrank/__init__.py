"""mixrank: soft-clustering catalog recommender on Spark.

Cleans a product catalog, encodes it, fits Gaussian mixtures with
distributed EM, evaluates the clustering, profiles users from their
invoice lines and ranks unbought products for every user, for a table
of requests or for a request stream.
"""

__version__ = "0.1.0"
