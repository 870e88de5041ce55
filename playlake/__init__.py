"""playlake: a Spark data lake for a video-game catalogue.

Store and statistics API responses, price and player-count archives and the
landing files of each fetch run are ingested into load-stamped raw tables,
cleaned, and joined into three refined tables (an app dimension and two
histories), with fetch planning and data-quality reports on the side.

Every job is a plain function over DataFrames, so Catalyst sees the whole
plan: filters reach the Parquet scans, narrow projections are taken before
any shuffle, and Python runs only where Spark has no built-in (opening ZIP
archives and issuing HTTP requests).
"""

from playlake.lake import Lake

__all__ = ["Lake"]
