"""Row-level business rules, implemented as column expressions that run inside the JVM.

Building an expression costs a round trip to the JVM per node. Columns are immutable, so the
larger expressions are built once per process and cached.
"""
