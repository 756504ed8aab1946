"""The ingestion jobs' final tables restated as DuckDB SQL over ``export_lines``."""

from clicktrail.plans.attribution_sql import ATTRIBUTION_CTE
from clicktrail.plans.exports_sql import CLICKSTREAM_ROWS_CTE

CLICKSTREAM_INGEST = CLICKSTREAM_ROWS_CTE + """,
files AS (
    SELECT fileName, list(line ORDER BY lineNumber) AS content,
           list(lineNumber ORDER BY lineNumber) AS nums
    FROM export_lines
    WHERE starts_with(fileName, 'exports/clickstream/')
    GROUP BY fileName
),
leaders AS (
    SELECT fileName FROM (
        SELECT fileName, first_value(fileName) OVER (
            PARTITION BY content, nums
            ORDER BY try_cast(regexp_extract(fileName, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) IS NULL, fileName) AS leader
        FROM files
    ) f
    WHERE fileName = leader
)
SELECT fileName, lineNumber, userId, eventId, eventTime, eventType, attributes
FROM cs
WHERE fileName IN (SELECT fileName FROM leaders)
"""

# Purchase files without later copies, with their delivery days.
PURCHASE_FILES_CTE = CLICKSTREAM_ROWS_CTE + """,
files AS (
    SELECT fileName,
           coalesce(try_cast(regexp_extract(fileName, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE), DATE '9999-12-31') AS day,
           list(line ORDER BY lineNumber) AS content, list(lineNumber ORDER BY lineNumber) AS nums
    FROM export_lines
    WHERE starts_with(fileName, 'exports/purchases/')
    GROUP BY fileName
),
firsts AS (
    SELECT fileName, day FROM (
        SELECT *, row_number() OVER (PARTITION BY content, nums ORDER BY day, fileName) AS n FROM files
    ) f
    WHERE n = 1
)
"""

PURCHASES_UPSERT = PURCHASE_FILES_CTE + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, fileName AS sourceFile
FROM (
    SELECT ps.*, row_number() OVER (
        PARTITION BY purchaseId ORDER BY day DESC, fileName DESC, lineNumber DESC) AS r
    FROM ps JOIN firsts USING (fileName)
    WHERE purchaseId IS NOT NULL
) t
WHERE r = 1
"""

PURCHASES_HISTORY = PURCHASE_FILES_CTE + """,
daily AS (
    SELECT purchaseId, day, {'t': purchaseTime, 'c': billingCost, 'f': isConfirmed} AS v
    FROM ps JOIN firsts USING (fileName)
    WHERE purchaseId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchaseId, day ORDER BY fileName DESC, lineNumber DESC) = 1
),
begun AS (
    SELECT * FROM daily
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY purchaseId ORDER BY day)
)
SELECT purchaseId, v.t AS purchaseTime, v.c AS billingCost, v.f AS isConfirmed, day AS validFrom,
       lead(day) OVER (PARTITION BY purchaseId ORDER BY day) AS validTo
FROM begun
"""

NIGHTLY_CAMPAIGN_REPORT = (
    "WITH click_events AS (SELECT DISTINCT userId, eventId, eventTime, eventType, attributes FROM ("
    + CLICKSTREAM_INGEST + ") c), purchases AS (" + PURCHASES_UPSERT + "), "
    + ATTRIBUTION_CTE.replace("WITH ev AS", "ev AS", 1) + """,
channel AS (SELECT campaignId, channelId, count(*) AS n FROM lab WHERE eventType = 'app_open' GROUP BY ALL),
opened AS (
    SELECT campaignId, channelId, sum(n) OVER (PARTITION BY campaignId) AS opens FROM channel
    QUALIFY row_number() OVER (PARTITION BY campaignId ORDER BY n DESC, channelId NULLS LAST) = 1
),
paid AS (
    SELECT campaignId, count(DISTINCT sessionId) AS sessions, count(DISTINCT purchaseId) AS purchases,
           CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
    FROM confirmed GROUP BY campaignId
)
SELECT campaignId, CAST(coalesce(max(opens), 0) AS BIGINT) AS opens, max(channelId) AS topChannelId,
       coalesce(max(sessions), 0) AS sessions, coalesce(max(purchases), 0) AS purchases, coalesce(max(revenue), 0) AS revenue
FROM (SELECT * FROM opened UNION ALL BY NAME SELECT * FROM paid) u
GROUP BY campaignId
""")
