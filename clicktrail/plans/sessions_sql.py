"""The session jobs restated as DuckDB SQL over the raw ``click_events`` table.

Each constant is one statement returning what the job of the same name
returns. The statements walk each user's events with plain windows, the
obvious single-machine way, and so give the tests an independent check of
the chunked, skew-tolerant Spark plan. JSON is parsed with DuckDB's own
parser: text that is not a JSON object gives no map, as in Spark.
"""

# Session events with parsed attributes, position, segment and labels.
LABELLED_EVENTS_CTE = """
WITH ev AS (
    SELECT userId, eventId, eventTime, eventType, attributes,
           CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
                THEN try_cast(attributes AS JSON) END AS j
    FROM click_events
    WHERE eventType IN ('app_open', 'purchase', 'app_close')
),
num AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY userId
               ORDER BY eventTime NULLS FIRST, length(eventId) NULLS FIRST, eventId NULLS FIRST,
                        eventType NULLS FIRST, attributes NULLS FIRST) AS pos
    FROM ev
),
lab AS (
    SELECT *,
           coalesce(count(*) FILTER (WHERE eventType = 'app_close') OVER (
               PARTITION BY userId ORDER BY pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment,
           CASE WHEN eventType = 'app_open' THEN
               CASE WHEN json_exists(j, '$.campaign_id') THEN json_extract_string(j, '$.campaign_id')
                    ELSE 'unknownCampaignId' END END AS campaignId,
           CASE WHEN eventType = 'app_open' THEN
               CASE WHEN json_exists(j, '$.channel_id') THEN json_extract_string(j, '$.channel_id')
                    ELSE 'unknownChannelId' END END AS channelId,
           CASE WHEN eventType = 'purchase' THEN
               CASE WHEN json_exists(j, '$.purchase_id') THEN json_extract_string(j, '$.purchase_id')
                    ELSE 'unknownPurchaseId' END END AS purchaseId
    FROM num
)
"""

# Adds one row per (userId, segment) with its status, and the emitted sessions.
SEGMENTS_CTE = LABELLED_EVENTS_CTE + """,
seg AS (
    SELECT userId, segment,
           bool_or(eventType = 'app_close') AS closed,
           max(md5(concat_ws('/', coalesce(CAST(epoch_us(eventTime) AS VARCHAR), 'n'),
                             coalesce(CAST(length(eventId) AS VARCHAR), 'n'),
                             coalesce(CAST(length(attributes) AS VARCHAR), 'n'),
                             coalesce(eventId, ''), coalesce(attributes, ''),
                             CASE WHEN userId IS NULL THEN 'n' ELSE 'u:' || userId END)))
               FILTER (WHERE eventType = 'app_close') AS sessionId,
           arg_max({'c': campaignId, 'h': channelId}, pos) FILTER (WHERE eventType = 'app_open') AS op,
           count(*) FILTER (WHERE eventType = 'app_open') AS opens,
           count(*) FILTER (WHERE eventType = 'purchase') AS npur,
           coalesce(list(purchaseId ORDER BY pos) FILTER (WHERE eventType = 'purchase'),
                    []::VARCHAR[]) AS purchaseIds
    FROM lab
    GROUP BY userId, segment
),
st AS (
    SELECT *,
           CASE WHEN NOT closed THEN 'unclosed'
                WHEN npur = 0 THEN 'empty'
                WHEN opens > 0 THEN 'attributed'
                WHEN coalesce(count(*) FILTER (WHERE closed AND npur > 0 AND opens > 0) OVER (
                        PARTITION BY userId ORDER BY segment
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 THEN 'orphan'
                ELSE 'leading' END AS status
    FROM seg
),
emitted AS (
    SELECT userId, segment, sessionId,
           CASE WHEN status = 'orphan' THEN 'unknownCampaignId' ELSE op.c END AS campaignId,
           CASE WHEN status = 'orphan' THEN 'unknownChannelId' ELSE op.h END AS channelId,
           purchaseIds, status
    FROM st
    WHERE status IN ('attributed', 'orphan')
)
"""

SESSION_SEGMENTS = SEGMENTS_CTE + """
SELECT userId, segment, closed, op.c AS campaignId, op.h AS channelId, purchaseIds, status
FROM st
"""

SESSIONIZE_EVENTS = LABELLED_EVENTS_CTE + """
SELECT userId, eventId, eventTime, eventType, attributes, pos, segment
FROM lab
"""

SESSION_CAMPAIGN = SEGMENTS_CTE + """
SELECT userId, segment, op.c AS campaignId, op.h AS channelId
FROM st
WHERE closed AND opens > 0
"""

PURCHASE_SESSIONS = SEGMENTS_CTE + """
SELECT userId, segment, sessionId, campaignId, channelId, purchaseIds, status
FROM emitted
"""

ORPHAN_SESSIONS = SEGMENTS_CTE + """
SELECT userId, segment, campaignId, channelId, purchaseIds
FROM emitted
WHERE status = 'orphan'
"""

LEADING_PURCHASES = SEGMENTS_CTE + """
SELECT userId, segment, CAST(i AS INTEGER) AS idx, purchaseIds[i] AS purchaseId
FROM st, range(1, len(purchaseIds) + 1) AS r(i)
WHERE status = 'leading'
"""

UNCLOSED_SESSIONS = SEGMENTS_CTE + """
SELECT userId, segment, op.c AS campaignId, op.h AS channelId, purchaseIds
FROM st
WHERE status = 'unclosed'
"""

SESSION_PURCHASES = SEGMENTS_CTE + """
SELECT sessionId, campaignId, channelId, unnest(purchaseIds) AS purchaseId
FROM emitted
"""

SESSION_IDS = SEGMENTS_CTE + """
SELECT userId, segment, sessionId
FROM emitted
"""

INLINE_SESSIONS = SEGMENTS_CTE + """
SELECT purchaseIds, campaignId, channelId
FROM emitted
"""
