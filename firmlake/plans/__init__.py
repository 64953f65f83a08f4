"""Batch jobs. Each takes (spark, data_dir, lake_dir=None, ...) and returns a DataFrame."""

from firmlake.plans.companies.changes import (
    company_change_feed,
    company_history,
    listing_changes,
)
from firmlake.plans.companies.consensus import company_best_record, sender_disagreements
from firmlake.plans.companies.current import company_current_upsert
from firmlake.plans.companies.duplicates import (
    duplicate_company_candidates,
    duplicate_company_clusters,
)
from firmlake.plans.companies.industries import (
    industry_crosswalk,
    leading_industry_codes,
)
from firmlake.plans.control.housekeeping import obsolete_folders
from firmlake.plans.control.reports import control_reconciliation, staged_date_listing
from firmlake.plans.control.state import control_state_upsert
from firmlake.plans.families.hierarchy import (
    family_ancestor_closure,
    family_level_check,
)
from firmlake.plans.families.membership import (
    family_member_changes,
    family_members_merge,
    family_summary,
)
from firmlake.plans.families.ownership import (
    linked_family_groups,
    ultimate_owner_resolution,
)
from firmlake.plans.marts.enrichment import (
    company_family_enrichment,
    members_as_of_company,
)
from firmlake.plans.marts.stocks import (
    app_stocks_by_company,
    exchange_rollup,
    industry_geography_cube,
    listings_per_company,
    stocks_by_family,
)
from firmlake.plans.models.delivery_anomalies import delivery_anomaly_detection
from firmlake.plans.models.industry_group import industry_group_prediction
from firmlake.plans.models.member_matching import member_company_matching
from firmlake.plans.quality.deliveries import delivery_timeliness
from firmlake.plans.quality.numbers import company_number_audit
from firmlake.plans.quality.profiles import (
    company_column_profile,
    company_date_typing,
    warehouse_integrity,
)
from firmlake.plans.quality.rejections import quarantine_report, quarantine_resolution
from firmlake.plans.quality.sketches import (
    approx_distinct_companies,
    approx_frequent_keys,
    approx_size_quantiles,
)
from firmlake.plans.staging.archive import upload_archive, upload_folder_drain
from firmlake.plans.staging.ingest import staging_ingest, staging_restart
from firmlake.plans.staging.retention import staging_retention
from firmlake.plans.staging.takeover import staging_takeover
from firmlake.plans.staging.upkeep import (
    staged_duplicate_repair,
    staged_schema_merge,
    staging_compaction,
)
from firmlake.plans.uploads.contents import upload_folder_scan, upload_typed_read
from firmlake.plans.uploads.fields import (
    upload_schema_inference,
    upload_type_violations,
    whitelist_coverage,
)
from firmlake.plans.uploads.names import upload_name_audit
from firmlake.plans.uploads.redeliveries import upload_redelivery_check
from firmlake.plans.warehouse.audit import warehouse_audit
from firmlake.plans.warehouse.catchup import late_file_catchup
from firmlake.plans.warehouse.corrections import correction_load
from firmlake.plans.warehouse.full_load import control_register, full_load_run
from firmlake.plans.warehouse.load import (
    warehouse_load,
    warehouse_load_data_blocks,
    warehouse_load_family_tree,
)
from firmlake.plans.warehouse.quarantine import quarantine_load, quarantine_replay
from firmlake.plans.warehouse.repair import warehouse_repair
from firmlake.plans.warehouse.rules import rule_driven_flatten, rule_driven_validation
from firmlake.plans.warehouse.tables import (
    dw_company_data,
    dw_family_tree,
    dw_family_tree_members,
    dw_industry_code,
    dw_stock_exchanges,
    industry_code_arrays,
    listings_outer_flatten,
)
