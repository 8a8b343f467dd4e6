"""PCA, clustering, nearest neighbours and cluster quality metrics, computed for many categories at once.

Rows with identical features are first deduplicated into one weighted point. All categories and all candidate
cluster counts then share the same few Spark passes over those points. Models are tables keyed by category,
so neither the size nor the number of categories is limited by a single machine.
"""
