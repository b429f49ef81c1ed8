"""Tables that are updated incrementally as new files land in a folder.

Late data is always accepted, so there are no watermarks. Regardless of how rows are batched or
ordered, each table converges to the result of the batch computation over all rows.
"""
