"""Compare each query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from cloakroom.queries import (
    keys,
    keys_sql,
    landing,
    landing_sql,
    pseudonyms,
    pseudonyms_sql,
    requests,
    requests_sql,
    risk,
    risk_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.helpers import assert_same_rows

REFERENCE_SQL_BY_QUERY = {
    keys.audit_key_coverage: keys_sql.KEY_COVERAGE,
    landing.erase_from_landing_folder: landing_sql.ERASED_LINE_COUNTS,
    landing.find_unprotected_personal_columns: landing_sql.UNPROTECTED_COLUMNS,
    landing.infer_file_schemas: landing_sql.COLUMN_TYPES,
    landing.ingest_landing_folder: landing_sql.RECORDS,
    landing.landing_file_sizes: landing_sql.FILE_SIZES,
    landing.load_new_files_once: landing_sql.LOAD_LEDGER,
    landing.pseudonymize_landing_folder: landing_sql.PSEUDONYMIZED_RECORDS,
    landing.run_deidentification: landing_sql.OUTPUT_COUNTS,
    landing.validate_landing_files: landing_sql.VALIDATION_REPORT,
    pseudonyms.audit_guessable_pseudonyms: pseudonyms_sql.DICTIONARY_ATTACK_RISK,
    pseudonyms.audit_shared_pseudonyms: pseudonyms_sql.SHARED_PSEUDONYMS,
    pseudonyms.audit_split_pseudonyms: pseudonyms_sql.CUSTOMERS_WITH_MULTIPLE_PSEUDONYMS,
    pseudonyms.keyed_pseudonyms: pseudonyms_sql.KEYED_PSEUDONYMS,
    pseudonyms.pseudonym_history: pseudonyms_sql.PSEUDONYM_HISTORY,
    pseudonyms.pseudonymize_records: pseudonyms_sql.PSEUDONYMIZED_RECORDS,
    pseudonyms.pseudonymize_table: pseudonyms_sql.RECORD_PSEUDONYMS,
    pseudonyms.summarize_by_pseudonym: pseudonyms_sql.PSEUDONYM_SUMMARY,
    requests.audit_erasure_residue: requests_sql.RESIDUAL_RECORD_COUNTS,
    requests.audit_request_deadlines: requests_sql.OVERDUE_REQUESTS,
    requests.find_near_duplicate_subjects: requests_sql.NEAR_DUPLICATES,
    requests.find_requester_rows: requests_sql.REQUESTER_ROWS,
    requests.link_subject_ids: requests_sql.SUBJECT_GROUPS,
    requests.purge_inactive_subjects: requests_sql.RETENTION_DECISIONS,
    requests.trace_erasure_reach: requests_sql.ERASURE_REACH,
    risk.measure_attribute_disclosure: risk_sql.ATTRIBUTE_DISCLOSURE,
    risk.measure_k_anonymity: risk_sql.GROUP_SIZES,
    risk.measure_linkage_risk: risk_sql.LINKAGE_RISK,
    risk.release_generalized: risk_sql.GENERALIZED_RELEASE,
    risk.search_generalization_levels: risk_sql.GENERALIZATION_LEVELS,
    streams.stream_current_customers: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_erasure_requests: streams_sql.ERASURE_LOG,
    streams.stream_key_gap_monitor: streams_sql.DAILY_KEY_GAPS,
    streams.stream_updates_after_erasure: streams_sql.UPDATES_AFTER_ERASURE,
    tables.alias_original_columns: tables_sql.ORIGINAL_COLUMNS,
    tables.distinct_customer_ids: tables_sql.DISTINCT_IDS,
    tables.drop_key_column: tables_sql.ROWS_WITH_KEY_ENTRY,
    tables.join_record_keys: tables_sql.RECORD_KEY_STATES,
    tables.join_versions: tables_sql.STORED_AND_LOADED_VERSIONS,
    tables.preview_masked_rows: tables_sql.FIRST_MASKED_ROWS,
    tables.preview_records: tables_sql.FIRST_RECORDS,
    tables.read_change_feed: tables_sql.CHANGE_FEED,
    tables.read_source_formats: tables_sql.EXPORT_ROUND_TRIP,
    tables.rewrite_table: tables_sql.WITHOUT_PLAINTEXT_COLUMNS,
    tables.save_table: tables_sql.WELL_FORMED_KEYS,
    tables.save_table_new_schema: tables_sql.PSEUDONYMOUS_FEED,
    tables.scan_table: tables_sql.STORED_TOKENS,
    tables.select_all_with_key_length: tables_sql.ROWS_WITH_KEY_LENGTH,
    tables.select_personal_columns: tables_sql.PERSONAL_VALUES,
    tables.set_folded_email: tables_sql.NORMALIZED_EMAILS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_query_matches_duckdb(request, outcomes, query, dataset):
    result = outcomes[query, dataset].result()
    columns, rows = request.getfixturevalue(dataset).sql(REFERENCE_SQL_BY_QUERY[query])
    assert result.column_names == columns
    assert_same_rows(result.to_pylist(), rows)
