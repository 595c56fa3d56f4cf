"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame."""

from chronofleet.jobs.activity.counts import (
    action_rollup,
    daily_cumulative_users,
    window_assign,
    window_count_anomalies,
)
from chronofleet.jobs.activity.graphs import device_handover_rank, user_device_groups
from chronofleet.jobs.activity.sequences import (
    device_handover_counts,
    device_trailing_counts,
    fault_recovery_pattern,
    latest_actions_per_device,
)
from chronofleet.jobs.devices.context import (
    action_status_asof,
    device_join_coverage,
    faults_before_offline,
)
from chronofleet.jobs.devices.status import (
    device_daily_uptime,
    device_flapping,
    device_state_upsert,
    device_status_periods,
    fleet_status_counts,
)
from chronofleet.jobs.estimates.sketches import (
    approx_active_devices,
    approx_delay_quantiles,
    approx_heavy_hitters,
)
from chronofleet.jobs.ingest.archive import archive_message_log
from chronofleet.jobs.ingest.declared import declared_tables_sql, live_sensor_readings
from chronofleet.jobs.ingest.feeds import (
    action_backfill_merge,
    broker_gaps,
    feed_reconciliation,
    window_count_upsert,
)
from chronofleet.jobs.ingest.files import (
    ingest_action_files,
    ingest_status_files,
    ingest_user_files,
    rejected_file_lines,
)
from chronofleet.jobs.ingest.messages import (
    ingest_broker_messages,
    rejected_messages,
    subscription_traffic,
    topic_subscription_fanout,
)
from chronofleet.jobs.learning.predictions import (
    device_behaviour_clusters,
    hourly_load_forecast,
    next_action_model,
    offline_risk_model,
)
from chronofleet.jobs.named.entry import (
    live_query_changes,
    run_named_query,
    run_subscribed_query,
)
from chronofleet.jobs.named.files import (
    file_cumulate_window,
    file_group_aggregation,
    file_having_filter,
    file_hopping_window,
    file_interval_join,
    file_over_aggregation,
    file_pattern_recognition,
    file_projection,
    file_regular_join,
    file_top_n_filter,
    file_tumbling_window,
    file_where_filter,
    file_window_join,
)
from chronofleet.jobs.named.live import (
    live_cumulate_window,
    live_group_aggregation,
    live_having_filter,
    live_hopping_window,
    live_interval_join,
    live_over_aggregation,
    live_pattern_recognition,
    live_projection,
    live_regular_join,
    live_top_n_filter,
    live_tumbling_window,
    live_where_filter,
    live_window_join,
)
from chronofleet.jobs.streams.alerts import (
    stream_device_silence,
    stream_fault_alerts,
    stream_unanswered_links,
)
from chronofleet.jobs.streams.changelogs import (
    changelog_device_counts,
    changelog_top_n,
    changelog_user_counts,
)
from chronofleet.jobs.streams.cleaning import (
    stream_deduplicate_actions,
    stream_status_changes,
)
from chronofleet.jobs.streams.views import stream_updating_sql, stream_view_sql
from chronofleet.jobs.streams.windows import (
    stream_recent_status_join,
    stream_user_sessions,
    stream_window_top_devices,
)
from chronofleet.jobs.timing.monitors import live_late_drop_monitor, live_processing_lag
from chronofleet.jobs.timing.watermarks import (
    event_time_audit,
    late_records,
    on_time_window_counts,
    watermark_delay_tradeoff,
    watermark_progress,
)
from chronofleet.jobs.users.accounts import (
    user_activity_summary,
    user_group_count,
    user_key_violations,
    user_projection,
)
from chronofleet.jobs.users.windows import (
    stream_user_window_report,
    user_tumbling_window,
    user_window_report,
)

__all__ = [
    "action_backfill_merge",
    "action_rollup",
    "action_status_asof",
    "approx_active_devices",
    "approx_delay_quantiles",
    "approx_heavy_hitters",
    "archive_message_log",
    "broker_gaps",
    "changelog_device_counts",
    "changelog_top_n",
    "changelog_user_counts",
    "daily_cumulative_users",
    "declared_tables_sql",
    "device_behaviour_clusters",
    "device_daily_uptime",
    "device_flapping",
    "device_handover_counts",
    "device_handover_rank",
    "device_join_coverage",
    "device_state_upsert",
    "device_status_periods",
    "device_trailing_counts",
    "event_time_audit",
    "fault_recovery_pattern",
    "faults_before_offline",
    "feed_reconciliation",
    "file_cumulate_window",
    "file_group_aggregation",
    "file_having_filter",
    "file_hopping_window",
    "file_interval_join",
    "file_over_aggregation",
    "file_pattern_recognition",
    "file_projection",
    "file_regular_join",
    "file_top_n_filter",
    "file_tumbling_window",
    "file_where_filter",
    "file_window_join",
    "fleet_status_counts",
    "hourly_load_forecast",
    "ingest_action_files",
    "ingest_broker_messages",
    "ingest_status_files",
    "ingest_user_files",
    "late_records",
    "latest_actions_per_device",
    "live_cumulate_window",
    "live_group_aggregation",
    "live_having_filter",
    "live_hopping_window",
    "live_interval_join",
    "live_late_drop_monitor",
    "live_over_aggregation",
    "live_pattern_recognition",
    "live_processing_lag",
    "live_projection",
    "live_query_changes",
    "live_regular_join",
    "live_sensor_readings",
    "live_top_n_filter",
    "live_tumbling_window",
    "live_where_filter",
    "live_window_join",
    "next_action_model",
    "offline_risk_model",
    "on_time_window_counts",
    "rejected_file_lines",
    "rejected_messages",
    "run_named_query",
    "run_subscribed_query",
    "stream_deduplicate_actions",
    "stream_device_silence",
    "stream_fault_alerts",
    "stream_recent_status_join",
    "stream_status_changes",
    "stream_unanswered_links",
    "stream_updating_sql",
    "stream_user_sessions",
    "stream_user_window_report",
    "stream_view_sql",
    "stream_window_top_devices",
    "subscription_traffic",
    "topic_subscription_fanout",
    "user_activity_summary",
    "user_device_groups",
    "user_group_count",
    "user_key_violations",
    "user_projection",
    "user_tumbling_window",
    "user_window_report",
    "watermark_delay_tradeoff",
    "watermark_progress",
    "window_assign",
    "window_count_anomalies",
    "window_count_upsert",
]
