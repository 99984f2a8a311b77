"""DataFrame transformations.

Unless documented otherwise, ``ratings`` holds valid rows of ``user_id``, ``item_id``, ``rating``
and ``epoch_s``, possibly with duplicates, and ``movies`` has one row of ``title`` and ``genres`` per
``item_id``. Ratings may be heavily skewed towards a single user, movie or duplicated row.
"""
