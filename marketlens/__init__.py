"""Attribution, unit economics, enrichment and audits for online marketplaces, on Spark."""

__version__ = "0.1.0"
