"""eddy: windowed analytics on Spark tables and streams.

The library is a set of functions from DataFrame to DataFrame, usable with
``df.transform``. It covers tokenising text and keeping running counts per key,
count windows and time windows, event-time watermarks with late-data handling,
per-window summaries, and jobs that move records between text files, topic
archives, wide-column tables and key-value hashes.

Subpackages:

* ``eddy.functions``  - Column expressions (splitting, decoding, time helpers).
* ``eddy.operators``  - keyed, windowed and ordered operators on DataFrames.
* ``eddy.sources``    - readers for text files, landing folders and tables.
* ``eddy.sinks``      - writers for text files, topics and upsert tables.
* ``eddy.streaming``  - Structured Streaming runners and keyed state processors.
* ``eddy.plans``      - ready-made queries and jobs over a folder of tables.
"""

__version__ = "0.1.0"
