"""Map each deterministic query to the DuckDB reference SQL that produces its expected result."""

from martwright.graphs import queries as graphs
from martwright.graphs import sql as graphs_sql
from martwright.history import queries as history
from martwright.history import sql as history_sql
from martwright.models import queries as models
from martwright.models import sql as models_sql
from martwright.plans import queries as plans
from martwright.plans import sql as plans_sql
from martwright.previews import queries as previews
from martwright.previews import sql as previews_sql
from martwright.quality import queries as quality
from martwright.quality import sql as quality_sql
from martwright.repairs import queries as repairs
from martwright.repairs import sql as repairs_sql
from martwright.reports import queries as reports
from martwright.reports import sql as reports_sql
from martwright.streaming import queries as streaming
from martwright.streaming import sql as streaming_sql

STATEMENTS = {
    plans.load_dim_users: plans_sql.MERGED_USERS,
    plans.load_dim_products: plans_sql.MERGED_PRODUCTS,
    plans.load_fact_orders: plans_sql.APPENDED_FACTS,
    plans.build_calendar_dim: plans_sql.CALENDAR_DAYS,
    plans.select_next_drop: plans_sql.NEXT_DROPS,
    plans.commit_load_mark: plans_sql.COMMITTED_MARKS,
    plans.run_next_drop: plans_sql.NEXT_DROP_FACTS,
    plans.run_all_drops: plans_sql.CAUGHT_UP_FACTS,
    plans.bootstrap_warehouse: plans_sql.BOOTSTRAPPED_STAR,
    plans.retry_parked_orders: plans_sql.RELEASED_FACTS,
    plans.resume_failed_run: plans_sql.RESTART_REPORT,
    plans.guard_overlapping_runs: plans_sql.OVERLAP_REPORT,
    plans.load_shop_orders: plans_sql.SHOP_FACTS,
    plans.refresh_category_totals: plans_sql.CATEGORY_TOTALS,
    plans.run_named_drop: plans_sql.NAMED_DROP_FACTS,
    plans.run_in_catalog: plans_sql.SALES_AFTER_EACH_DROP,
    plans.consolidate_shop_files: plans_sql.CONSOLIDATED_FACTS,
    quality.scan_orders_csv: quality_sql.SCANNED_ORDERS,
    quality.scan_users_csv: quality_sql.SCANNED_USERS,
    quality.scan_products_csv: quality_sql.SCANNED_PRODUCTS,
    quality.quarantine_csv_lines: quality_sql.UNUSABLE_LINES,
    quality.infer_csv_types: quality_sql.COLUMN_TYPES,
    quality.csv_header_drift: quality_sql.HEADER_DRIFT,
    quality.drop_folder_inventory: quality_sql.FOLDER_INVENTORY,
    quality.order_rejects: quality_sql.REJECTED_ORDERS,
    quality.load_reconciliation: quality_sql.CONTROL_TOTALS,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    quality.drop_health_check: quality_sql.DROP_HEALTH,
    quality.duplicate_key_report: quality_sql.REPEATED_IDS,
    quality.cast_loss_audit: quality_sql.CAST_LOSSES,
    quality.late_order_report: quality_sql.LATENESS,
    quality.star_integrity_audit: quality_sql.INTEGRITY_VIOLATIONS,
    history.user_change_feed: history_sql.USER_CHANGES,
    history.product_change_feed: history_sql.PRODUCT_CHANGES,
    history.product_validity_history: history_sql.PRODUCT_PERIODS,
    history.price_orders_as_of: history_sql.ORDER_PRICES,
    history.price_change_impact: history_sql.UNITS_AROUND_CHANGES,
    history.product_load_changelog: history_sql.PRODUCT_CHANGELOG,
    history.match_returns: history_sql.RETURNS_WITH_PURCHASES,
    repairs.upsert_order_corrections: repairs_sql.CORRECTED_FACTS,
    repairs.backfill_missed_orders: repairs_sql.BACKFILLED_FACTS,
    repairs.dedupe_fact_table: repairs_sql.DEDUPLICATED_FACTS,
    repairs.rollback_dim_snapshot: repairs_sql.ROLLED_BACK_PRODUCTS,
    repairs.repair_current_flags: repairs_sql.REPAIRED_FLAGS,
    repairs.infer_missing_members: repairs_sql.MISSING_MEMBERS,
    repairs.anonymize_departed_users: repairs_sql.ANONYMIZED_USERS,
    repairs.migrate_price_precision: repairs_sql.WIDENED_PRICES,
    repairs.restore_lost_versions: repairs_sql.RESTORED_VERSIONS,
    reports.publish_sales_mart: reports_sql.SALES_MART,
    reports.revenue_calendar_rollup: reports_sql.CALENDAR_ROLLUP,
    reports.daily_sales_trend: reports_sql.DAILY_TREND,
    reports.category_growth: reports_sql.MONTHLY_GROWTH,
    reports.weekday_sales_pivot: reports_sql.WEEKDAY_UNITS,
    reports.state_category_cube: reports_sql.STATE_CATEGORY_TOTALS,
    reports.top_products: reports_sql.BEST_SELLERS,
    reports.vendor_scorecard: reports_sql.VENDOR_TOTALS,
    reports.product_abc_classes: reports_sql.ABC_CLASSES,
    reports.restate_sales_current: reports_sql.RESTATED_SALES,
    reports.idle_products: reports_sql.UNSOLD_PRODUCTS,
    reports.discount_effect: reports_sql.DISCOUNT_UPLIFT,
    reports.age_band_sales: reports_sql.SALES_BY_AGE,
    reports.signup_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.customer_rfm_scores: reports_sql.RFM_SCORES,
    reports.buyer_growth_accounting: reports_sql.GROWTH_ACCOUNTING,
    reports.customer_milestones: reports_sql.MILESTONES,
    reports.monthly_product_snapshot: reports_sql.PRODUCT_MONTHS,
    reports.quantity_outliers: reports_sql.OVERSIZED_ORDERS,
    reports.daily_orders_by_zone: reports_sql.ORDERS_BY_LOCAL_DAY,
    graphs.link_duplicate_accounts: graphs_sql.LINKED_ACCOUNTS,
    graphs.golden_customer_records: graphs_sql.GOLDEN_RECORDS,
    graphs.similar_account_pairs: graphs_sql.FUZZY_ACCOUNT_MATCHES,
    graphs.product_affinity_pairs: graphs_sql.AFFINITY_PAIRS,
    graphs.frequent_product_sets: graphs_sql.FREQUENT_ITEMSETS,
    graphs.copurchase_rank: graphs_sql.PRODUCT_PAGERANK,
    streaming.stream_dim_users: streaming_sql.USER_DIMENSION,
    streaming.stream_dim_products: streaming_sql.PRODUCT_DIMENSION,
    streaming.stream_fact_orders: streaming_sql.ORDER_FACTS,
    streaming.stream_order_dedup: streaming_sql.DISTINCT_ORDERS,
    streaming.stream_daily_summary: streaming_sql.DAILY_SUMMARY,
    streaming.stream_daily_close: streaming_sql.CLOSED_DAYS,
    streaming.stream_order_sessions: streaming_sql.SESSIONS,
    streaming.stream_price_alerts: streaming_sql.PRICE_ALERTS,
    streaming.stream_signup_orders: streaming_sql.SIGNUP_ORDERS,
    models.price_elasticity: models_sql.CATEGORY_ELASTICITY,
    previews.users_as_read: previews_sql.USERS_AS_READ,
    previews.users_as_typed: previews_sql.USERS_AS_TYPED,
    previews.products_as_keyed: previews_sql.PRODUCTS_AS_KEYED,
    previews.retained_users: previews_sql.RETAINED_USERS,
    previews.merged_users: previews_sql.MERGED_USERS,
    previews.added_versions: previews_sql.ADDED_VERSIONS,
    previews.expired_versions: previews_sql.EXPIRED_VERSIONS,
    previews.untouched_products: previews_sql.UNTOUCHED_PRODUCTS,
    previews.merged_products: previews_sql.MERGED_PRODUCTS,
    previews.orders_with_user: previews_sql.ORDERS_WITH_USER,
    previews.orders_with_product: previews_sql.ORDERS_WITH_PRODUCT,
    previews.new_facts: previews_sql.NEW_FACTS,
    previews.fact_day_span: previews_sql.FACT_DAY_SPAN,
    previews.calendar_days: previews_sql.CALENDAR_DAYS,
}
