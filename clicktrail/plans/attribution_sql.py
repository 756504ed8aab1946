"""The attribution job and its revenue reports restated as DuckDB SQL.

Money is summed as DECIMAL(38,6) and returned as DOUBLE, as the Spark jobs
do, so the sums do not depend on row order.
"""

from clicktrail.plans.sessions_sql import SEGMENTS_CTE

# Purchase events of emitted sessions joined to billing rows, plus the click.
ATTRIBUTION_CTE = SEGMENTS_CTE + """,
attr AS (
    SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed,
           s.sessionId, s.campaignId, s.channelId, s.status,
           e.userId, e.segment, e.pos, e.eventTime AS clickTime
    FROM lab e
    JOIN emitted s ON e.userId IS NOT DISTINCT FROM s.userId AND e.segment = s.segment
    JOIN purchases p ON p.purchaseId = e.purchaseId
    WHERE e.eventType = 'purchase'
),
confirmed AS (
    SELECT * FROM attr WHERE isConfirmed
)
"""

PURCHASE_ATTRIBUTION = ATTRIBUTION_CTE + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, sessionId, campaignId, channelId
FROM attr
ORDER BY purchaseTime NULLS FIRST, purchaseId NULLS FIRST, sessionId NULLS FIRST,
         billingCost NULLS FIRST, isConfirmed NULLS FIRST
"""

# The attribution rows without their order.
ATTRIBUTION_ROWS = ATTRIBUTION_CTE + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, sessionId, campaignId, channelId
FROM attr
"""

CAMPAIGN_REVENUE = ATTRIBUTION_CTE + """
SELECT campaignId, CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS sumBillingCost
FROM confirmed
GROUP BY campaignId
"""

TOP_CAMPAIGNS = CAMPAIGN_REVENUE + """
ORDER BY sumBillingCost DESC NULLS LAST, campaignId ASC NULLS FIRST
LIMIT 10
"""

CAMPAIGN_REVENUE_DAILY = ATTRIBUTION_CTE + """
SELECT campaignId, CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS purchases,
       CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM confirmed
GROUP BY ALL
"""

TOP_CAMPAIGNS_PER_DAY = """
SELECT day, CAST(rank AS INTEGER) AS rank, campaignId, revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY day ORDER BY revenue DESC NULLS LAST, campaignId ASC NULLS FIRST) AS rank
    FROM (""" + CAMPAIGN_REVENUE_DAILY + """) d
) r
WHERE rank <= 3
"""

CAMPAIGN_REVENUE_RANK = """
SELECT campaignId, sumBillingCost,
       CAST(dense_rank() OVER (ORDER BY sumBillingCost DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN total <> 0 THEN sumBillingCost / total END AS share
FROM (
    SELECT *, CAST(sum(CAST(sumBillingCost AS DECIMAL(38, 6))) OVER () AS DOUBLE) AS total
    FROM (""" + CAMPAIGN_REVENUE + """) c
) t
"""

CHANNEL_REVENUE = ATTRIBUTION_CTE + """
SELECT channelId, count(*) AS purchases, count(DISTINCT sessionId) AS sessions,
       CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM confirmed
GROUP BY channelId
"""

CAMPAIGN_CHANNEL_ROLLUP = ATTRIBUTION_CTE + """
SELECT CASE grouping(campaignId, channelId) WHEN 0 THEN 'pair' WHEN 1 THEN 'campaign'
            ELSE 'total' END AS level,
       campaignId, channelId, count(*) AS purchases,
       CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM confirmed
GROUP BY ROLLUP (campaignId, channelId)
"""
