"""Result tables maintained incrementally with Structured Streaming.

Every ``maintain_*`` function starts a query and returns it. By default the query processes the
available data and stops; with an ``interval`` such as '1 minute' it keeps running. When restarted
on the same path, it resumes from its checkpoint. No job uses a watermark, so late data is never
dropped.
"""
