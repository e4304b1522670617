"""Jobs that write to a warehouse.

A stage is a function of ``(draft, run, ...)`` that modifies tables in the ``draft`` transaction and returns metrics.
``Run.stage`` executes a stage, logs it and commits its changes atomically.
The entry points are in ``daily`` and ``upkeep``.
"""
