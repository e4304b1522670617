"""Structured Streaming versions of the incremental jobs.

The warehouse accepts arbitrarily late data, so the streams use no watermark. Their unbounded state (accepted ids,
events, pending deposits) is stored in warehouse tables rather than in the executors' state store. The tables converge
to the result of a batch build, regardless of micro-batch order and size.
"""
