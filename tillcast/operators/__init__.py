"""DataFrame transformations.

Parameter names indicate the expected input table:

- ``reports``: raw sales reports from the stores, including duplicates and corrections.
- ``days``: one row per store and date, as returned by :func:`tillcast.operators.panel.current_days`.
- ``stores``: the store dimension table, with one row per store.
- ``plans``: entries in the approved operating calendar, including revisions.
- ``forecasts``: the log of issued forecasts.
- ``pairs``: rows with an ``actual`` and a ``predicted`` amount.
"""
