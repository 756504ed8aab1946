"""The export-file jobs restated as DuckDB SQL over ``export_lines``."""

from clicktrail.plans.sessions_sql import SEGMENTS_CTE

_SPLIT = """
    SELECT fileName, lineNumber, line,
           string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS fields
    FROM export_lines
    WHERE lineNumber <> 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

_TS = """CASE WHEN {f} ~ '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{1,2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$'
     THEN try_cast(regexp_replace(regexp_replace({f}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T', '\\1 '),
                                  '^(\\d{{4}}-\\d{{2}}-\\d{{2}}) (\\d):', '\\1 0\\2:') AS TIMESTAMP)
          AT TIME ZONE 'UTC' END"""
_DBL = """CASE WHEN {f} ~ '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$' THEN CAST({f} AS DOUBLE) END"""
_BOOL = """CASE lower({f}) WHEN 'true' THEN true WHEN 'false' THEN false END"""


def _field(i: int) -> str:
    return f"nullif(fields[{i}], '')"


TSV_SCAN = """
SELECT fileName, lineNumber, fields FROM (""" + _SPLIT + """) s
WHERE starts_with(fileName, 'exports/')
"""

CLICKSTREAM_ROWS_CTE = """
WITH cs AS (
    SELECT fileName, lineNumber, fields, len(fields) AS n,
           """ + _field(1) + """ AS userId, """ + _field(2) + """ AS eventId,
           """ + _TS.format(f=_field(3)) + """ AS eventTime,
           """ + _field(4) + """ AS eventType, """ + _field(5) + """ AS attributes,
           """ + _field(3) + """ AS eventTimeText
    FROM (""" + _SPLIT + """) s
    WHERE starts_with(fileName, 'exports/clickstream/')
),
ps AS (
    SELECT fileName, lineNumber, fields, len(fields) AS n,
           """ + _field(1) + """ AS purchaseId,
           """ + _TS.format(f=_field(2)) + """ AS purchaseTime,
           """ + _DBL.format(f=_field(3)) + """ AS billingCost,
           """ + _BOOL.format(f=_field(4)) + """ AS isConfirmed,
           """ + _field(2) + """ AS purchaseTimeText, """ + _field(3) + """ AS billingCostText,
           """ + _field(4) + """ AS isConfirmedText
    FROM (""" + _SPLIT + """) s
    WHERE starts_with(fileName, 'exports/purchases/')
)
"""

CLICKSTREAM_SOURCE = CLICKSTREAM_ROWS_CTE + """
SELECT fileName, lineNumber, userId, eventId, eventTime, eventType, attributes FROM cs
"""

PURCHASES_SOURCE = CLICKSTREAM_ROWS_CTE + """
SELECT fileName, lineNumber, purchaseId, purchaseTime, billingCost, isConfirmed FROM ps
"""

# Lines with their first problem: field count, then each typed column in order.
PROBLEMS_CTE = CLICKSTREAM_ROWS_CTE + """,
problems AS (
    SELECT fileName, lineNumber,
           CASE WHEN n NOT IN (4, 5) THEN 'field_count'
                WHEN eventTimeText IS NOT NULL AND eventTime IS NULL THEN 'bad_eventTime' END AS reason
    FROM cs
    UNION ALL
    SELECT fileName, lineNumber,
           CASE WHEN n <> 4 THEN 'field_count'
                WHEN purchaseTimeText IS NOT NULL AND purchaseTime IS NULL THEN 'bad_purchaseTime'
                WHEN billingCostText IS NOT NULL AND billingCost IS NULL THEN 'bad_billingCost'
                WHEN isConfirmedText IS NOT NULL AND isConfirmed IS NULL THEN 'bad_isConfirmed'
           END AS reason
    FROM ps
)
"""

EXPORT_QUARANTINE = PROBLEMS_CTE + """
SELECT p.fileName, p.lineNumber, e.line, p.reason
FROM problems p
JOIN export_lines e ON e.fileName = p.fileName AND e.lineNumber = p.lineNumber
WHERE p.reason IS NOT NULL
"""

EXPORT_REDELIVERY = """
WITH files AS (
    SELECT fileName, count(*) AS lines,
           list(line ORDER BY lineNumber) AS content, list(lineNumber ORDER BY lineNumber) AS nums
    FROM export_lines
    GROUP BY fileName
),
grouped AS (
    SELECT fileName, lines, min(fileName) OVER (PARTITION BY content, nums) AS "group",
           count(*) OVER (PARTITION BY content, nums) AS copies
    FROM files
)
SELECT fileName, "group", lines FROM grouped WHERE copies > 1
"""

# The attribution over all data lines of the exports, as views named like the tables.
ATTRIBUTION_FROM_EXPORTS = CLICKSTREAM_ROWS_CTE + """,
click_events AS (SELECT userId, eventId, eventTime, eventType, attributes FROM cs),
purchases AS (SELECT purchaseId, purchaseTime, billingCost, isConfirmed FROM ps),
""" + SEGMENTS_CTE.replace("WITH ev AS", "ev AS", 1) + """
SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed,
       s.sessionId, s.campaignId, s.channelId
FROM lab e
JOIN emitted s ON e.userId IS NOT DISTINCT FROM s.userId AND e.segment = s.segment
JOIN purchases p ON p.purchaseId = e.purchaseId
WHERE e.eventType = 'purchase'
ORDER BY p.purchaseTime NULLS FIRST, p.purchaseId NULLS FIRST, s.sessionId NULLS FIRST,
         p.billingCost NULLS FIRST, p.isConfirmed NULLS FIRST
"""
