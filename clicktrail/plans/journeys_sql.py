"""The journey reports restated as DuckDB SQL."""

from clicktrail.plans.attribution_sql import ATTRIBUTION_CTE

# Touches with the revenue of converting sessions, and the number of conversions before each.
PATHS_CTE = ATTRIBUTION_CTE + """,
earned AS (
    SELECT userId, segment, coalesce(sum(CAST(billingCost AS DECIMAL(38, 6))), 0) AS revenue
    FROM confirmed GROUP BY userId, segment
),
touch AS (
    SELECT seg.userId, seg.segment, r.revenue,
           CASE WHEN seg.op IS NULL THEN 'unknownCampaignId' ELSE seg.op.c END AS campaignId,
           CASE WHEN seg.op IS NULL THEN 'unknownChannelId' ELSE seg.op.h END AS channelId
    FROM seg
    LEFT JOIN emitted e ON seg.userId IS NOT DISTINCT FROM e.userId AND seg.segment = e.segment
    LEFT JOIN earned r ON seg.userId IS NOT DISTINCT FROM r.userId AND seg.segment = r.segment
    WHERE seg.opens > 0 OR e.segment IS NOT NULL
),
path AS (
    SELECT *, count(revenue) OVER (
        PARTITION BY userId ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - CASE WHEN revenue IS NULL THEN 0 ELSE 1 END AS path
    FROM touch
),
credited AS (
    SELECT campaignId, channelId, max(revenue) OVER p AS paid, count(*) OVER p AS touches,
           segment = min(segment) OVER p AS isFirst, segment = max(segment) OVER p AS isLast
    FROM path WINDOW p AS (PARTITION BY userId, path)
)
"""

MULTI_TOUCH_REVENUE = PATHS_CTE + """
SELECT campaignId, channelId,
       CAST(sum(CASE WHEN isFirst THEN paid ELSE 0 END) AS DOUBLE) AS firstRevenue,
       sum(CAST(paid AS DOUBLE) / touches) AS linearRevenue,
       CAST(sum(CASE WHEN isLast THEN paid ELSE 0 END) AS DOUBLE) AS lastRevenue
FROM credited WHERE paid IS NOT NULL
GROUP BY campaignId, channelId
"""

CAMPAIGN_OVERLAP = """
WITH opens AS (
    SELECT DISTINCT userId, json_extract_string(try_cast(attributes AS JSON), '$.campaign_id') AS campaign
    FROM click_events
    WHERE eventType = 'app_open' AND userId IS NOT NULL AND json_type(try_cast(attributes AS JSON)) = 'OBJECT'
),
audience AS (SELECT campaign, count(*) AS n FROM opens WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT a.campaign AS campaignA, b.campaign AS campaignB, count(*) AS sharedUsers,
       count(*) / least(any_value(x.n), any_value(y.n)) AS shareOfSmaller
FROM opens a JOIN opens b ON a.userId = b.userId AND a.campaign < b.campaign
JOIN audience x ON x.campaign = a.campaign JOIN audience y ON y.campaign = b.campaign
GROUP BY a.campaign, b.campaign
"""

CAMPAIGN_COHORTS = ATTRIBUTION_CTE + """,
opened AS (
    SELECT userId, campaignId, eventTime,
           row_number() OVER (PARTITION BY userId ORDER BY pos) AS nth
    FROM lab WHERE eventType = 'app_open' AND userId IS NOT NULL AND eventTime IS NOT NULL
),
cohort AS (
    SELECT userId, campaignId, CAST(date_trunc('week', eventTime) AS DATE) AS cohortWeek FROM opened WHERE nth = 1
),
sizes AS (SELECT campaignId, cohortWeek, count(*) AS cohortUsers FROM cohort GROUP BY ALL),
happened AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', eventTime) AS DATE) AS week, 1 AS active, NULL AS paid FROM click_events
    UNION ALL
    SELECT userId, CAST(date_trunc('week', purchaseTime) AS DATE), 0, CAST(billingCost AS DECIMAL(38, 6)) FROM confirmed
)
SELECT c.campaignId, c.cohortWeek, h.week, any_value(s.cohortUsers) AS cohortUsers,
       CAST(sum(h.active) AS BIGINT) AS activeUsers, CAST(coalesce(sum(h.paid), 0) AS DOUBLE) AS revenue
FROM happened h JOIN cohort c ON h.userId = c.userId
JOIN sizes s ON s.campaignId IS NOT DISTINCT FROM c.campaignId AND s.cohortWeek = c.cohortWeek
GROUP BY c.campaignId, c.cohortWeek, h.week
"""
