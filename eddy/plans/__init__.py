"""Ready-made queries of ``(spark, base_dir)`` over a folder of Parquet tables.

* ``events``: keyed device readings (windows, sessions, count windows, watermarks, late data).
* ``topics``: topic archives and consumer offsets (sources, decoders, counts, lag).
* ``text``: landed text lines (words, delimited records, word windows).
* ``cells``: wide-column cells and pending puts (scans, exports, upserts).
* ``hashes``: key-value import lines and hashes (parsing, loads, exports).
"""
