"""Event vocabulary, attribute keys and sentinel labels used by every job.

The values must match what the mobile app and the attribution rules expect, so
they live in one frozen object. Pass a modified copy (``dataclasses.replace``)
to any job to run the same logic over a differently named clickstream.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    # Event types that drive sessions, compared exactly (case and spaces matter).
    open_event: str = "app_open"
    purchase_event: str = "purchase"
    close_event: str = "app_close"

    # Keys read from the parsed JSON attributes.
    campaign_key: str = "campaign_id"
    channel_key: str = "channel_id"
    purchase_key: str = "purchase_id"
    query_key: str = "query"

    # Labels given when the attribute map or its key is missing.
    unknown_campaign: str = "unknownCampaignId"
    unknown_channel: str = "unknownChannelId"
    unknown_purchase: str = "unknownPurchaseId"

    # Every event type the app is known to send; anything else is suspicious.
    known_events: tuple[str, ...] = (
        "app_open",
        "purchase",
        "app_close",
        "search_product",
        "view_product_details",
        "add_to_cart",
        "remove_from_cart",
        "share_product",
        "view_category",
        "notification_received",
    )

    # Browsing events used by the campaign funnel and the search report.
    search_event: str = "search_product"
    view_event: str = "view_product_details"
    cart_event: str = "add_to_cart"

    @property
    def session_events(self) -> tuple[str, str, str]:
        return (self.open_event, self.purchase_event, self.close_event)


DEFAULT = Vocabulary()


@dataclass(frozen=True)
class Tuning:
    """Knobs that change how work is split, never what is computed.

    chunk_seconds: width of the time chunks a user's events are split into
        before numbering them. A user holding a large share of all rows is
        then spread over many tasks instead of being sorted in one. Zero
        numbers each user in a single window, for inputs known to be small.
    money_scale: decimal places kept when summing money; sums are computed
        exactly in decimal and returned as double, so they do not depend on
        row order or partitioning.
    history_buckets: buckets by user of the rows a stepwise job has
        received; a user hit by late rows is recomputed from its bucket only.
    whole_user_events: a step cuts each user's events in one window, which
        moves them once, unless a user has more new events than this.
    light_bytes: stepwise jobs use two partitions and fixed plans while the
        rows they received take less than this.
    """

    chunk_seconds: int = 900
    money_scale: int = 6
    history_buckets: int = 4
    whole_user_events: int = 1_000_000
    light_bytes: int = 32 << 20


TUNING = Tuning()
