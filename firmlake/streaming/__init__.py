"""Streaming jobs. Each takes (spark, data_dir, lake_dir=None, ...) and returns a DataFrame.

Each run processes the files that have arrived since the previous run on the same lake, then stops.
The corresponding ``start_*`` functions accept any stream and can run continuously.
"""

from firmlake.streaming.loads import stream_staging_ingest, stream_warehouse_load
from firmlake.streaming.monitors import stream_feed_pairing, stream_quarantine_rate
from firmlake.streaming.stocks import stream_stocks_mart
