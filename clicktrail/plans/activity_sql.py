"""The traffic, reach, funnel and path reports restated as DuckDB SQL."""

from clicktrail.plans.sessions_sql import SEGMENTS_CTE

SESSION_STATS = SEGMENTS_CTE + """
SELECT s.userId, s.segment, s.status, count(*) AS events,
       count(*) FILTER (WHERE l.eventType = 'purchase') AS purchases,
       min(l.eventTime) AS firstTime, max(l.eventTime) AS lastTime,
       (epoch_us(max(l.eventTime)) - epoch_us(min(l.eventTime))) / 1e6 AS seconds
FROM st s
JOIN lab l ON l.userId IS NOT DISTINCT FROM s.userId AND l.segment = s.segment
WHERE s.closed
GROUP BY s.userId, s.segment, s.status
"""

CAMPAIGN_REACH = """
SELECT json_extract_string(
           CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
                THEN try_cast(attributes AS JSON) END, '$.campaign_id') AS campaignId,
       count(DISTINCT userId) AS users, count(*) AS opens
FROM click_events
WHERE eventType = 'app_open'
GROUP BY 1
"""

DAILY_ACTIVE_USERS = """
SELECT CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT userId) AS users,
       count(*) AS events, count(*) FILTER (WHERE eventType = 'app_open') AS opens
FROM click_events
WHERE eventTime IS NOT NULL
GROUP BY 1
"""

HOURLY_EVENT_COUNTS = """
SELECT date_trunc('hour', eventTime) AS windowStart, eventType,
       count(*) AS events, count(DISTINCT userId) AS users
FROM click_events
WHERE eventTime IS NOT NULL
GROUP BY 1, 2
"""

CAMPAIGN_FUNNEL = """
WITH ev AS (
    SELECT *, CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
                   THEN try_cast(attributes AS JSON) END AS j,
           row_number() OVER (
               PARTITION BY userId
               ORDER BY eventTime NULLS FIRST, length(eventId) NULLS FIRST, eventId NULLS FIRST,
                        eventType NULLS FIRST, attributes NULLS FIRST) AS pos
    FROM click_events
),
seg AS (
    SELECT *, coalesce(count(*) FILTER (WHERE eventType = 'app_close') OVER (
                  PARTITION BY userId ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment,
           CASE WHEN eventType = 'app_open' THEN
               CASE WHEN json_exists(j, '$.campaign_id') THEN json_extract_string(j, '$.campaign_id')
                    ELSE 'unknownCampaignId' END END AS campaignId
    FROM ev
),
per AS (
    SELECT userId, segment,
           arg_max({'c': campaignId}, pos) FILTER (WHERE eventType = 'app_open') AS op,
           count(*) FILTER (WHERE eventType = 'app_open') AS opens,
           bool_or(eventType = 'view_product_details') AS v,
           bool_or(eventType = 'add_to_cart') AS c,
           bool_or(eventType = 'purchase') AS p
    FROM seg GROUP BY userId, segment
)
SELECT op.c AS campaignId, count(*) AS segments,
       count(*) FILTER (WHERE v) AS withView, count(*) FILTER (WHERE c) AS withCart,
       count(*) FILTER (WHERE p) AS withPurchase
FROM per
WHERE opens > 0
GROUP BY 1
"""

CHANNEL_PATHS = SEGMENTS_CTE + """,
cut AS (
    SELECT userId, arg_min(lastOpen, segment) AS cutoff
    FROM (
        SELECT l.userId, l.segment, max(l.pos) AS lastOpen
        FROM lab l
        JOIN st s ON l.userId IS NOT DISTINCT FROM s.userId AND l.segment = s.segment
        WHERE s.status = 'attributed' AND l.eventType = 'app_open'
        GROUP BY l.userId, l.segment
    ) a
    GROUP BY userId
),
o AS (
    SELECT l.userId, l.pos, coalesce(l.channelId, 'null') AS ch,
           lag(coalesce(l.channelId, 'null')) OVER (PARTITION BY l.userId ORDER BY l.pos) AS prev
    FROM lab l JOIN cut c ON l.userId IS NOT DISTINCT FROM c.userId
    WHERE l.eventType = 'app_open' AND l.pos <= c.cutoff
),
paths AS (
    SELECT userId, list(ch ORDER BY pos) AS steps
    FROM o WHERE prev IS NULL OR prev <> ch
    GROUP BY userId
)
SELECT array_to_string(steps, ' > ') AS path, CAST(len(steps) AS INTEGER) AS steps,
       count(*) AS users
FROM paths
GROUP BY 1, 2
"""
