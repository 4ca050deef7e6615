"""E-commerce event analytics on Spark, from JSON messages to per-minute business metrics."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
