"""Traffic analytics jobs for shop views, purchases and web server page requests."""

from pulseloom.jobs.traffic.categories import category_window_apply
from pulseloom.jobs.traffic.hourly import (
    behavior_order_violations,
    live_hourly_traffic,
    merge_traffic_files,
    page_views_hourly,
    traffic_hourly_stream,
    unique_visitors_approx,
    unique_visitors_hourly,
)
from pulseloom.jobs.traffic.items import (
    hot_items,
    hot_items_report,
    hot_items_stream,
    live_hot_items,
    rank_items_in_files,
)
from pulseloom.jobs.traffic.pages import (
    frequent_pages_approx,
    hot_pages,
    hot_pages_stream,
    live_hot_pages,
)
from pulseloom.jobs.traffic.propensity import buy_propensity, score_with_saved_model
from pulseloom.jobs.traffic.retention import visitor_retention
from pulseloom.jobs.traffic.sections import site_section_traffic
from pulseloom.jobs.traffic.shoppers import user_sessions, view_to_buy_funnel

__all__ = [
    "behavior_order_violations",
    "buy_propensity",
    "category_window_apply",
    "frequent_pages_approx",
    "hot_items",
    "hot_items_report",
    "hot_items_stream",
    "hot_pages",
    "hot_pages_stream",
    "live_hot_items",
    "live_hot_pages",
    "live_hourly_traffic",
    "merge_traffic_files",
    "page_views_hourly",
    "rank_items_in_files",
    "score_with_saved_model",
    "site_section_traffic",
    "traffic_hourly_stream",
    "unique_visitors_approx",
    "unique_visitors_hourly",
    "user_sessions",
    "view_to_buy_funnel",
    "visitor_retention",
]
