"""Call-signalling analytics on Spark: from decoded captures to repeat-call reports."""

__version__ = "0.1.0"
