"""Call-centre transcript analytics on Spark.

Landed call documents are validated, cleaned and stored first-write-wins; stored calls
are scored for conversion, upsell revenue and sentiment; per-agent and per-day
summaries and dashboard datasets are derived from the scored calls. Batch loads and a
file stream share the same DataFrame transforms.
"""

__version__ = "0.1.0"
