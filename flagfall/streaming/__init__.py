"""Structured Streaming jobs that update tables as trip files arrive.

None uses a watermark: files contain trips from months ago and timestamps decades in the future, so a watermark would
drop valid trips. Batch cost is bounded in other ways. Aggregates grow with the number of zones and the date range,
and only the affected months are rewritten. Per-trip state is stored in Parquet tables, from which a batch reads only
the days it affects.
"""
