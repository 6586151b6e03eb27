"""Ad click aggregation and click fraud filtering."""

from pulseloom.jobs.ads.attribution import ad_purchase_attribution
from pulseloom.jobs.ads.bots import click_bot_scores
from pulseloom.jobs.ads.cap import (
    ad_click_blacklist,
    ad_click_cap,
    ad_click_capped_sliding,
    ad_click_guard_stream,
    live_click_guard,
)
from pulseloom.jobs.ads.counts import (
    ad_click_sliding,
    ad_click_sliding_stream,
    live_click_counts,
    province_ad_aggregate,
    province_top_ads,
)

__all__ = [
    "ad_click_blacklist",
    "ad_click_cap",
    "ad_click_capped_sliding",
    "ad_click_guard_stream",
    "ad_click_sliding",
    "ad_click_sliding_stream",
    "ad_purchase_attribution",
    "click_bot_scores",
    "live_click_counts",
    "live_click_guard",
    "province_ad_aggregate",
    "province_top_ads",
]
