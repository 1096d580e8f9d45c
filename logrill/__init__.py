"""logrill: event-log and text analytics as Spark DataFrame operators.

The same operators run on batch DataFrames and on Structured Streaming
DataFrames.  They parse JSON and delimited logs, route and merge record
streams, count words and keyed events, aggregate over tumbling, sliding,
session and count windows under watermarks, and deliver results to topics,
key-value hashes, search indexes, relational tables and time-bucketed file
archives.

Subpackages:

* ``sources``    - readers for topics, text files, delimited exports and tables
* ``functions``  - column expressions (tokens, record decoding, dates, buckets)
* ``operators``  - DataFrame -> DataFrame transforms (routing, scans, windows)
* ``sinks``      - writers and payload builders for external systems
* ``streaming``  - keyed state functions and streaming job runners
* ``plans``      - the assembled jobs, each a function of (spark, table folder)
"""

from logrill.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
