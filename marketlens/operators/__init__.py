"""DataFrame-to-DataFrame transformations that neither reference paths nor publish tables.

Most are lazy. Those that fit a model, check a DataFrame's size for broadcasting or materialize an
intermediate result for reuse trigger Spark jobs when called.
"""
