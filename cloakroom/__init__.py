"""De-identification of customer data on Spark: replace personal data with tokens."""

__version__ = "0.1.0"
