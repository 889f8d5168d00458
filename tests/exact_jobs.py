"""Map each job with an exact expected result to the name of its reference SQL query."""

from vaxtally.extracts import jobs as extracts
from vaxtally.plans import jobs as plans
from vaxtally.quality import jobs as quality
from vaxtally.records import jobs as records
from vaxtally.reports import jobs as reports
from vaxtally.sinks import jobs as sinks
from vaxtally.sources import jobs as sources
from vaxtally.streaming import jobs as streaming
from vaxtally.trends import jobs as trends

SQL_DEFINITIONS = {
    reports.zone_avg_males: "reports/zone_avg_males",
    reports.zone_avg_females: "reports/zone_avg_females",
    reports.top_first_dose: "reports/top_first_dose",
    reports.top_second_dose: "reports/top_second_dose",
    reports.top_dose_pairs: "reports/top_dose_pairs",
    reports.booster_share: "reports/booster_share",
    reports.supplier_profile: "reports/supplier_profile",
    plans.zone_averages_job: "plans/zone_documents",
    plans.peak_doses_job: "reports/top_dose_pairs",
    plans.booster_share_job: "reports/booster_share",
    plans.supplier_profile_job: "reports/supplier_profile",
    plans.all_reports_job: "plans/delivered_report_documents",
    plans.corrected_reports_job: "plans/corrected_report_documents",
    plans.reports_restart: "plans/document_counts",
    plans.document_database_publish: "plans/dry_run_counts",
    reports.zone_averages_sweep: "reports/zone_averages_sweep",
    reports.peak_dose_pairs_by_site: "reports/peak_dose_pairs_by_site",
    reports.top_dates_by_doses: "reports/top_dates_by_doses",
    reports.top_records_per_region_day: "reports/top_records_per_region_day",
    reports.booster_share_by_people: "reports/booster_share_by_people",
    reports.supplier_regions_by_people: "reports/supplier_regions_by_people",
    reports.site_profile: "reports/site_profile",
    reports.site_successor_totals: "reports/site_successor_totals",
    reports.dose_cube: "reports/dose_cube",
    reports.age_band_crosstab: "reports/age_band_crosstab",
    sources.csv_load: "sources/delivered_records",
    sources.csv_quarantine: "sources/quarantined_lines",
    sources.csv_header_check: "sources/header_report",
    sources.csv_infer_types: "sources/inferred_types",
    sources.sql_over_records: "sources/supplier_age_reach",
    extracts.region_activity: "extracts/region_activity",
    sinks.site_totals_export: "sinks/site_totals",
    sinks.site_totals_by_sex_export: "sinks/site_totals_by_sex",
    sinks.site_doses_export: "sinks/site_doses",
    sinks.record_documents_export: "sinks/record_documents",
    extracts.first_dose_entries: "extracts/first_dose_entries",
    extracts.record_zones: "extracts/record_zones",
    extracts.young_records: "extracts/young_records",
    extracts.young_boosted_records: "extracts/young_boosted_records",
    extracts.youngest_or_oldest_records: "extracts/youngest_or_oldest_records",
    extracts.supplier_concentration: "extracts/supplier_concentration",
    extracts.records_with_registered_names: "extracts/records_with_registered_names",
    extracts.records_of_site_type: "extracts/hub_records",
    extracts.multi_supplier_region_records: "extracts/multi_supplier_region_records",
    extracts.young_means_by_region: "extracts/young_means_by_region",
    extracts.supplier_code_counts: "extracts/supplier_code_counts",
    extracts.regions_by_supplier: "extracts/regions_by_supplier",
    extracts.infection_counts_by_region: "extracts/infection_counts_by_region",
    extracts.adults_by_supplier: "extracts/adults_by_supplier",
    extracts.suppliers_by_region: "extracts/suppliers_by_region",
    extracts.multi_supplier_regions: "extracts/multi_supplier_regions",
    records.distinct_rows: "records/distinct_rows",
    extracts.supplier_code_ranks: "extracts/supplier_code_ranks",
    extracts.usual_code_by_supplier: "extracts/usual_code_by_supplier",
    extracts.records_by_doses: "extracts/records_by_doses",
    extracts.top_booster_records: "extracts/top_booster_records",
    records.monthly_archive_load: "records/archive_months",
    records.apply_revisions: "records/current_records",
    records.record_history: "records/record_history",
    records.supplier_totals_refresh: "records/supplier_totals_before_and_after",
    records.totals_as_known: "records/totals_as_known",
    records.distinct_records: "records/distinct_records",
    records.records_ranked_by_doses: "records/ranking_by_doses",
    quality.column_profile: "quality/column_profile",
    quality.record_validation: "quality/record_problems",
    quality.region_key_audit: "quality/region_key_audit",
    quality.region_name_repair: "quality/region_name_matches",
    quality.site_register_reconciliation: "quality/site_register_reconciliation",
    quality.site_reporting_gaps: "quality/site_reporting_gaps",
    quality.site_day_outliers: "quality/site_day_outliers",
    quality.mixed_supplier_day_records: "quality/mixed_supplier_day_records",
    quality.reporting_delay_percentiles: "quality/reporting_delay_percentiles",
    quality.late_report_nowcast: "quality/late_report_nowcast",
    trends.daily_moving_average: "trends/daily_moving_average",
    trends.regional_coverage_curve: "trends/regional_coverage_curve",
    trends.site_coverage_milestones: "trends/site_coverage_milestones",
    trends.supplier_share_by_month: "trends/supplier_share_by_month",
    trends.leading_supplier_spells: "trends/leading_supplier_spells",
    trends.supplier_combinations: "trends/supplier_combinations",
    trends.second_dose_wait: "trends/second_dose_wait",
    streaming.stream_zone_averages: "reports/zone_averages",
    streaming.stream_peak_doses: "streaming/peak_dose_lists",
    streaming.stream_booster_share: "reports/booster_share",
    streaming.stream_supplier_profile: "reports/supplier_profile",
    streaming.stream_daily_totals: "streaming/site_daily_totals",
    streaming.stream_upload_sessions: "streaming/upload_sessions",
    streaming.stream_quick_revisions: "streaming/quick_revisions",
    streaming.stream_csv_ingest: "streaming/ingested_totals",
}
