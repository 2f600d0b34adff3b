"""tidemart: an e-commerce warehouse built from Spark DataFrame functions.

Raw feeds (bronze) are cleaned and flagged (silver), modelled as a US-dollar star
schema (gold) and summarised as reporting views (marts).  Every step is a plain
function from DataFrames to a DataFrame, so Catalyst sees one plan per job and can
push filters, prune columns and choose join strategies itself.
"""

__version__ = "0.1.0"
