"""Table-level operators: ``DataFrame`` in, ``DataFrame`` out, built on Spark's own operators."""
