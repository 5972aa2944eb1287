"""Reports over the star schema.

Every report takes ``(spark, source)``, where the source is a ``Star``, the location of a published
warehouse or a folder of staged feeds, and returns a DataFrame.
"""
