"""firmlens: Spark jobs that clean, enrich, link and monitor a data set of young firms and their founders.

Every operator is a function from DataFrames to a DataFrame built from Spark's own expressions, joins,
windows and aggregates. Remote services are not called: their stored replies arrive as tables
(probes, imprints, geocodes, translations, web pages, company pages) and are joined in.
"""

from firmlens.session import build_session, checkpoint_dir, sizing

__all__ = ["build_session", "checkpoint_dir", "sizing"]
