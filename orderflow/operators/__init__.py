"""DataFrame-to-DataFrame operators of the order jobs; each works on batch and
(where Spark allows) streaming DataFrames."""
