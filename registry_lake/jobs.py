"""Named jobs that run on a :class:`Dataset` directory. Each takes ``(spark, data_dir)``."""

from registry_lake.models import city_clusters, closures, trade_names, updates
from registry_lake.network import contacts, control, successors
from registry_lake.plans import (
    bronze,
    files,
    gold,
    history,
    housekeeping,
    labels,
    monthly,
    silver,
    text,
)
from registry_lake.quality import deliveries, keys, postal_codes, records, values
from registry_lake.reports import (
    activities,
    companies,
    estimates,
    lifecycle,
    offices,
    states,
    stored,
)
from registry_lake.streaming import archives, layers, monitors

_JOBS = (
    files.file_routing,
    files.shard_discovery,
    files.snapshot_selection,
    files.archive_lines,
    files.archive_status,
    text.delimited_scan,
    text.lenient_quote_scan,
    text.split_record_repair,
    bronze.bronze_establishments,
    bronze.bronze_municipalities,
    bronze.bronze_compaction,
    silver.silver_establishments,
    silver.silver_municipalities,
    labels.classify_establishments,
    labels.classify_municipalities,
    gold.gold_initial_load,
    gold.gold_establishments,
    gold.gold_bucketed_upsert,
    gold.gold_municipalities,
    gold.gold_replay,
    gold.gold_rollback,
    gold.gold_backfill,
    gold.gold_corrections,
    gold.gold_additions,
    gold.change_counts,
    monthly.monthly_refresh,
    monthly.monthly_refresh_restart,
    monthly.archives_to_office_counts,
    monthly.declared_table_refresh,
    housekeeping.lake_housekeeping,
    history.establishment_history,
    history.gold_sync_with_deletes,
    history.snapshot_change_feed,
    history.field_changes,
    activities.top_activities_by_city,
    activities.establishment_activities,
    activities.activity_bundles,
    companies.company_footprint,
    companies.branch_head_offices,
    companies.shared_addresses,
    estimates.approx_companies_by_city,
    estimates.approx_registry_growth,
    estimates.approx_age_quantiles,
    estimates.frequent_emails,
    lifecycle.status_transitions,
    lifecycle.relocation_flows,
    lifecycle.openings_and_closures,
    lifecycle.cohort_survival,
    offices.office_counts,
    offices.office_counts_by_city,
    offices.office_counts_trend,
    offices.office_counts_reconciliation,
    states.active_companies_rollup,
    states.status_by_state,
    states.state_extracts,
    stored.stored_gold_reports,
    deliveries.export_file_audit,
    deliveries.delivery_audit,
    deliveries.snapshot_completeness_check,
    keys.duplicate_key_audit,
    keys.fingerprint_blind_spots,
    keys.stale_gold_values,
    keys.reverted_changes,
    keys.vanished_establishments,
    keys.head_office_conflicts,
    records.cnpj_validation,
    records.record_validation,
    records.orphan_municipality_codes,
    records.municipality_namesakes,
    postal_codes.municipality_from_postal_code,
    values.column_profile,
    values.cleaning_loss_audit,
    archives.stream_archive_ingest,
    layers.stream_silver_dedupe,
    layers.stream_gold_upsert,
    monitors.stream_arrival_windows,
    monitors.stream_office_counts,
    monitors.stream_status_alerts,
    contacts.linked_company_groups,
    contacts.hops_to_unfit_company,
    control.city_control_rank,
    successors.possible_reregistrations,
    city_clusters.city_activity_clusters,
    closures.closure_risk,
    trade_names.activity_from_trade_name,
    updates.unusual_changes,
)

JOBS = {job.__name__: job for job in _JOBS}
