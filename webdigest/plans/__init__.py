"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the Parquet tables (``web_pages``, ``crawl_requests``,
``landed_files``, ``model_responses``, ``news``, ``news_images``,
``counter_messages``, ``editions``).  Jobs read only the columns they need;
Catalyst prunes the scans and pushes filters into them.
"""
