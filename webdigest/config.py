"""Defaults of the deployment: bucket root, topic and default dates.

Every job takes these as parameters; the values here are what the jobs use
when the caller gives none.
"""

import datetime as dt

# Bucket that holds the inbox (unprocessed/) and the archive (processed/).
STORE_ROOT = "s3a://newsroom-lake"
# Topic the monitoring stream publishes counter snapshots to.
COUNTER_TOPIC = "info-news"
# "Today" for newsletter ranges with a missing bound.
TODAY = dt.date(2024, 3, 31)
# Split point for two-wave runs (restarts, incremental reads), UTC.
CUTOFF = dt.datetime(2024, 2, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
# Load time stamped on records appended by a run.
RUN_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)
# Prompt budget in characters of item JSON (about 100k tokens); larger digests are shortlisted in chunks.
PROMPT_BUDGET_CHARS = 400_000
