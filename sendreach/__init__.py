"""Search-to-share attribution over search-API and CDN access logs, on Spark."""
