"""The reports on visits, searches and repeated purchases restated as DuckDB SQL."""

from clicktrail.plans.attribution_sql import ATTRIBUTION_CTE

# Earlier purchases are found by comparing each visit with all confirmed rows of its user.
VISIT_HISTORY = ATTRIBUTION_CTE + """,
opened AS (
    SELECT userId, segment,
           arg_min({'t': eventTime, 'c': campaignId, 'h': channelId, 'p': pos}, pos) FILTER (WHERE eventType = 'app_open') AS o,
           coalesce(max(pos) FILTER (WHERE eventType = 'purchase'), 0) AS lastPurchase,
           count(*) FILTER (WHERE eventType = 'app_open') AS opens,
           max(eventTime) FILTER (WHERE eventType = 'app_close') AS closeTime
    FROM lab GROUP BY userId, segment
),
visit AS (
    SELECT *, count(*) OVER (PARTITION BY userId ORDER BY segment) - 1 AS earlierVisits FROM opened WHERE opens > 0
),
paid AS (
    SELECT v.userId, v.segment, count(*) AS n, sum(CAST(c.billingCost AS DECIMAL(38, 6))) AS total
    FROM visit v JOIN confirmed c
      ON v.userId IS NOT DISTINCT FROM c.userId AND c.segment < v.segment AND c.purchaseTime < v.o.t
    GROUP BY v.userId, v.segment
)
SELECT v.userId, v.segment, v.o.t AS openTime, v.o.c AS campaignId, v.o.h AS channelId, v.earlierVisits,
       (epoch_us(v.o.t) - epoch_us(b.closeTime)) / 1e6 AS secondsAway,
       coalesce(p.n, 0) AS earlierPurchases, CAST(coalesce(p.total, 0) AS DOUBLE) AS earlierRevenue,
       v.lastPurchase > v.o.p AS purchased
FROM visit v
LEFT JOIN opened b ON v.userId IS NOT DISTINCT FROM b.userId AND b.segment = v.segment - 1
LEFT JOIN paid p ON v.userId IS NOT DISTINCT FROM p.userId AND p.segment = v.segment
"""

SEARCH_REVENUE = ATTRIBUTION_CTE + """,
placed AS (
    SELECT eventType, attributes, userId, coalesce(count(*) FILTER (WHERE eventType = 'app_close') OVER (
               PARTITION BY userId
               ORDER BY eventTime NULLS FIRST, length(eventId) NULLS FIRST, eventId NULLS FIRST,
                        eventType NULLS FIRST, attributes NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
    FROM click_events
),
searched AS (
    SELECT userId, segment, lower(trim(json_extract_string(try_cast(attributes AS JSON), '$.query'), ' ')) AS phrase
    FROM placed
    WHERE eventType = 'search_product' AND json_type(try_cast(attributes AS JSON)) = 'OBJECT'
),
per AS (SELECT phrase, userId, segment, count(*) AS n FROM searched WHERE phrase <> '' GROUP BY ALL),
earned AS (
    SELECT userId, segment, coalesce(sum(CAST(billingCost AS DECIMAL(38, 6))), 0) AS revenue
    FROM confirmed GROUP BY userId, segment
)
SELECT phrase, CAST(sum(n) AS BIGINT) AS searches, count(*) AS sessions, count(revenue) AS buyingSessions,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
FROM per p LEFT JOIN earned e ON p.userId IS NOT DISTINCT FROM e.userId AND p.segment = e.segment
GROUP BY phrase
"""

REVENUE_OVERCOUNT = ATTRIBUTION_CTE + """,
record AS (
    SELECT * FROM purchases QUALIFY row_number() OVER (
        PARTITION BY purchaseId
        ORDER BY purchaseTime DESC NULLS LAST, billingCost DESC NULLS LAST, isConfirmed DESC NULLS LAST) = 1
),
first_click AS (
    SELECT purchaseId, campaignId FROM attr QUALIFY row_number() OVER (
        PARTITION BY purchaseId ORDER BY clickTime NULLS LAST, userId NULLS FIRST, segment) = 1
),
net AS (
    SELECT c.campaignId, count(*) AS purchases, sum(CAST(r.billingCost AS DECIMAL(38, 6))) AS revenue
    FROM first_click c JOIN record r USING (purchaseId) WHERE r.isConfirmed GROUP BY c.campaignId
),
reported AS (
    SELECT campaignId, count(*) AS n, sum(CAST(billingCost AS DECIMAL(38, 6))) AS revenue FROM confirmed GROUP BY campaignId
)
SELECT r.campaignId, r.n AS reportedRows, CAST(coalesce(r.revenue, 0) AS DOUBLE) AS reportedRevenue,
       coalesce(n.purchases, 0) AS purchases, CAST(coalesce(n.revenue, 0) AS DOUBLE) AS netRevenue
FROM reported r LEFT JOIN net n ON r.campaignId IS NOT DISTINCT FROM n.campaignId
"""
