"""DuckDB SQL stating what the search-result jobs return, over the input
tables registered as views under their own names."""

SEARCH_RESULTS_INGEST = "SELECT resource_url, repository, path FROM search_hits"

LINE_MATCHES_INGEST = """
SELECT resource_url, repository, path, m.line_number AS line_number, m.line AS line
FROM (SELECT resource_url, repository, path, unnest(line_matches) AS m FROM search_hits)
"""

CONSOLIDATE_SEARCH_BATCHES = """
SELECT batch_id, count(*) AS rows, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM search_hits GROUP BY batch_id
"""

SEARCH_RESULTS_LOAD = "SELECT batch_id, resource_url, repository, path FROM search_hits"
