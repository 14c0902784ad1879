"""vigil: text moderation and e-commerce order processing on Spark.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function that works on batch and streaming input alike; I/O sits at the
edges in :mod:`vigil.sources` and :mod:`vigil.sinks`, and whole jobs live in
:mod:`vigil.plans` and :mod:`vigil.streaming`.
"""

__version__ = "0.1.0"
