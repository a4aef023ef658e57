"""Structured Streaming jobs that incrementally update tables as reports, forecasts and files arrive.

Corrections can arrive months late and must not be dropped, so a watermark could never evict state. The
jobs therefore keep their state in partitioned tables. Each micro-batch adds its rows there, recomputes only
the affected dates or stores, and upserts the results. Because results are recomputed rather than adjusted,
batches are idempotent: a job interrupted at any point can resume from its ``output_dir``.
"""
