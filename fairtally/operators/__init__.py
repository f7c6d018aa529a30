"""DataFrame transformations.

Clustering operators take *points*: a unique ``id``, finite ``features`` and a group label ``grp``.
Counting operators take *arrivals*: ``(seq, batch_id, item)`` events with at-least-once delivery.
"""
