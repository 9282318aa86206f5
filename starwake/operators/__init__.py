"""DataFrame-to-DataFrame analyses.

Most take ``counts``: a table ``(hour, repo_name, count)`` with at most one row per hour and repo,
as returned by :meth:`starwake.sources.store.HourlyStore.read`. Even the most starred repository has
only one row per calendar hour, so windows partitioned by repository stay small.
"""
