"""The data-quality jobs restated as DuckDB SQL."""

DEDUP_EVENTS = """
SELECT userId, eventId, eventTime, eventType, attributes,
       min(ingestTime) AS ingestTime, count(*) AS copies
FROM click_events
GROUP BY userId, eventId, eventTime, eventType, attributes
"""

PURCHASES_DEDUP = """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, count(*) AS copies
FROM purchases
GROUP BY purchaseId, purchaseTime, billingCost, isConfirmed
"""

BILLING_CONFLICTS = """
SELECT purchaseId, count(*) AS rows,
       count(DISTINCT (purchaseTime, billingCost, isConfirmed)) AS versions,
       count(DISTINCT (purchaseTime, billingCost, isConfirmed)) > 1 AS conflicting,
       count(DISTINCT coalesce(CAST(isConfirmed AS INTEGER), -1)) AS confirmedStates
FROM purchases
GROUP BY purchaseId
HAVING count(*) > 1
"""

EVENT_VALIDATION = """
SELECT userId, eventId, eventTime, eventType, attributes, ingestTime,
       CASE WHEN userId IS NULL THEN 'null_user'
            WHEN eventTime IS NULL THEN 'null_time'
            WHEN eventType IS NULL OR eventType NOT IN (
                'app_open', 'purchase', 'app_close', 'search_product', 'view_product_details',
                'add_to_cart', 'remove_from_cart', 'share_product', 'view_category',
                'notification_received') THEN 'bad_type'
            WHEN eventType IN ('app_open', 'purchase') AND attributes IS NOT NULL
                 AND attributes <> ''
                 AND coalesce(json_type(try_cast(attributes AS JSON)) = 'OBJECT', false) = false
                 THEN 'bad_attributes'
            ELSE 'ok' END AS reason
FROM click_events
"""

LATE_EVENTS = """
SELECT * FROM (
    SELECT userId, eventId, eventTime, ingestTime,
           CASE WHEN eventTime > ingestTime THEN 'future'
                WHEN (epoch_us(ingestTime) - epoch_us(eventTime)) / 1e6 > 3600 THEN 'late' END AS kind,
           (epoch_us(ingestTime) - epoch_us(eventTime)) / 1e6 AS lagSeconds
    FROM click_events
    WHERE eventTime IS NOT NULL
) t
WHERE kind IS NOT NULL
"""

HEAVY_USERS = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, userId ASC NULLS FIRST) AS INTEGER) AS rank,
       userId, events, events / (SELECT count(*) FROM click_events) AS share
FROM (SELECT userId, count(*) AS events FROM click_events GROUP BY userId) c
ORDER BY events DESC, userId ASC NULLS FIRST
LIMIT 100
"""
