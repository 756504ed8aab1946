"""The clickstream filters, labels and channel reports restated as DuckDB SQL."""

# App opens with their campaign and channel, NULL for anything missing.
OPEN_TAGS_CTE = """
WITH opens AS (
    SELECT userId, eventTime,
           CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
                THEN try_cast(attributes AS JSON) END AS j
    FROM click_events
    WHERE eventType = 'app_open'
),
tags AS (
    SELECT userId, eventTime,
           json_extract_string(j, '$.campaign_id') AS campaignId,
           json_extract_string(j, '$.channel_id') AS channelId,
           j IS NOT NULL AS tagged
    FROM opens
)
"""

SESSION_EVENTS = """
SELECT userId, eventId, eventTime, eventType, attributes, ingestTime
FROM click_events
WHERE eventType IN ('app_open', 'purchase', 'app_close')
"""

SESSION_STARTS = """
SELECT userId, eventId, eventTime, eventType, attributes, ingestTime
FROM click_events
WHERE eventType = 'app_open'
"""

CONFIRMED_PURCHASES = """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed
FROM purchases
WHERE isConfirmed
"""

CAMPAIGN_TAGS = OPEN_TAGS_CTE + """
SELECT userId, eventTime, campaignId, channelId FROM tags
"""

ATTRIBUTE_DEFAULTS = """
WITH ev AS (
    SELECT userId, eventTime, eventType,
           CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
                THEN try_cast(attributes AS JSON) END AS j
    FROM click_events
    WHERE eventType IN ('app_open', 'purchase')
)
SELECT userId, eventTime, eventType,
       CASE WHEN eventType = 'app_open' THEN
           CASE WHEN json_exists(j, '$.campaign_id') THEN json_extract_string(j, '$.campaign_id')
                ELSE 'unknownCampaignId' END END AS campaignId,
       CASE WHEN eventType = 'app_open' THEN
           CASE WHEN json_exists(j, '$.channel_id') THEN json_extract_string(j, '$.channel_id')
                ELSE 'unknownChannelId' END END AS channelId,
       CASE WHEN eventType = 'purchase' THEN
           CASE WHEN json_exists(j, '$.purchase_id') THEN json_extract_string(j, '$.purchase_id')
                ELSE 'unknownPurchaseId' END END AS purchaseId
FROM ev
"""

CHANNEL_SESSIONS = OPEN_TAGS_CTE + """
SELECT campaignId, channelId, count(*) AS uniqueSessionsCount
FROM tags
GROUP BY campaignId, channelId
"""

CHANNEL_SESSIONS_TAGGED = OPEN_TAGS_CTE + """
SELECT campaignId, channelId, count(*) FILTER (WHERE tagged) AS uniqueSessionsCount
FROM tags
GROUP BY campaignId, channelId
"""

_TOP_CHANNEL = """
SELECT campaignId, channelId, uniqueSessionsCount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY campaignId
        ORDER BY uniqueSessionsCount DESC, channelId ASC NULLS LAST) AS r
    FROM ({pairs}) p
) t
WHERE r = 1
ORDER BY campaignId ASC NULLS FIRST
"""

TOP_CHANNEL = _TOP_CHANNEL.format(pairs=CHANNEL_SESSIONS)

TOP_CHANNEL_TAGGED = _TOP_CHANNEL.format(pairs=CHANNEL_SESSIONS_TAGGED)
