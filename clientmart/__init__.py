"""A client-activity warehouse for trading accounts, written for Apache Spark.

Input files move through four layers: bronze (raw), silver (typed, validated and masked),
gold (star schema with history tables) and curated (one activity row per client).
"""

from clientmart.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
