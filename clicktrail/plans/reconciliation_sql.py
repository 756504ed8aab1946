"""The reconciliation jobs restated as DuckDB SQL."""

from clicktrail.plans.attribution_sql import ATTRIBUTION_CTE
from clicktrail.plans.sessions_sql import SEGMENTS_CTE

# Per purchase id, the statuses of the segments whose purchase events name it.
ID_FLAGS_CTE = SEGMENTS_CTE + """,
flags AS (
    SELECT l.purchaseId,
           bool_or(s.status = 'attributed') AS fa, bool_or(s.status = 'orphan') AS fo,
           bool_or(s.status = 'leading') AS fl, bool_or(s.status = 'unclosed') AS fu
    FROM lab l
    JOIN st s ON l.userId IS NOT DISTINCT FROM s.userId AND l.segment = s.segment
    WHERE l.eventType = 'purchase' AND l.purchaseId IS NOT NULL
    GROUP BY l.purchaseId
),
bucketed AS (
    SELECT p.*,
           CASE WHEN coalesce(f.fa, false) THEN 'attributed'
                WHEN coalesce(f.fo, false) THEN 'orphan'
                WHEN coalesce(f.fl, false) THEN 'leading'
                WHEN coalesce(f.fu, false) THEN 'unclosed'
                ELSE 'no_click' END AS bucket
    FROM purchases p LEFT JOIN flags f ON p.purchaseId = f.purchaseId
)
"""

UNATTRIBUTED_PURCHASES = ID_FLAGS_CTE + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, bucket AS reason
FROM bucketed
WHERE bucket NOT IN ('attributed', 'orphan')
"""

REVENUE_BY_STATUS = ID_FLAGS_CTE + """
SELECT bucket, count(*) AS purchases,
       CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM bucketed
WHERE isConfirmed
GROUP BY bucket
"""

UNMATCHED_PURCHASE_EVENTS = SEGMENTS_CTE + """
SELECT userId, segment, CAST(i AS INTEGER) AS idx, purchaseIds[i] AS purchaseId,
       campaignId, channelId
FROM emitted, range(1, len(purchaseIds) + 1) AS r(i)
WHERE purchaseIds[i] IS NULL
   OR purchaseIds[i] NOT IN (SELECT purchaseId FROM purchases)
"""

BILLING_DELAY = ATTRIBUTION_CTE + """
SELECT purchaseId, sessionId, clickTime, purchaseTime,
       (epoch_us(purchaseTime) - epoch_us(clickTime)) / 1e6 AS delaySeconds
FROM attr
"""

USER_PURCHASE_SUMMARY = ATTRIBUTION_CTE + """
SELECT e.userId, e.sessions, coalesce(a.purchases, 0) AS purchases, a.confirmedRevenue
FROM (SELECT userId, count(*) AS sessions FROM emitted GROUP BY userId) e
LEFT JOIN (
    SELECT userId, count(*) AS purchases,
           CAST(sum(CAST(billingCost AS DECIMAL(38, 6))) FILTER (WHERE isConfirmed) AS DOUBLE)
               AS confirmedRevenue
    FROM attr GROUP BY userId
) a ON e.userId IS NOT DISTINCT FROM a.userId
"""

USERS_WITHOUT_SESSIONS = SEGMENTS_CTE + """
SELECT userId, count(*) AS events,
       count(*) FILTER (WHERE eventType = 'app_open') AS opens,
       count(*) FILTER (WHERE eventType = 'purchase') AS purchases
FROM click_events c
WHERE NOT EXISTS (SELECT 1 FROM emitted e WHERE e.userId IS NOT DISTINCT FROM c.userId)
GROUP BY userId
"""

CAMPAIGN_CONVERSION = ATTRIBUTION_CTE + """,
o AS (SELECT campaignId, count(*) AS opens FROM lab WHERE eventType = 'app_open' GROUP BY 1),
s AS (SELECT campaignId, count(*) AS sessions FROM emitted WHERE status = 'attributed' GROUP BY 1),
c AS (SELECT campaignId, count(*) AS confirmedPurchases FROM confirmed GROUP BY 1),
k AS (SELECT campaignId FROM o UNION SELECT campaignId FROM s)
SELECT k.campaignId, coalesce(o.opens, 0) AS opens, coalesce(s.sessions, 0) AS sessions,
       coalesce(c.confirmedPurchases, 0) AS confirmedPurchases,
       CASE WHEN coalesce(o.opens, 0) > 0 THEN coalesce(s.sessions, 0) / o.opens END AS conversion
FROM k
LEFT JOIN o ON k.campaignId IS NOT DISTINCT FROM o.campaignId
LEFT JOIN s ON k.campaignId IS NOT DISTINCT FROM s.campaignId
LEFT JOIN c ON k.campaignId IS NOT DISTINCT FROM c.campaignId
"""
