"""Incremental jobs. Each processes the files that have landed since its last run, then stops.

Corrections can arrive arbitrarily late and must still be applied, so no watermark could safely
evict state. These jobs therefore keep state in partitioned Parquet tables instead of the executors'
state store, and each micro-batch reads only the keys it affects. A job's `buckets` argument sets
the number of ticker buckets per batch of bars; by default it is derived from the batch size.
"""
