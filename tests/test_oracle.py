"""Every job with oracle SQL returns the same multiset of rows as DuckDB at sf0.01."""

import pytest

from shoresh.plans import accounts, browse_log, graph, lexicon, lookups, maintenance
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (lexicon.letters_list, lexicon.LETTERS_LIST_SQL),
    (lexicon.roots_list, lexicon.ROOTS_LIST_SQL),
    (lexicon.roots_by_prefix, lexicon.ROOTS_BY_PREFIX_SQL),
    (lexicon.roots_by_parent, lexicon.ROOTS_BY_PARENT_SQL),
    (lexicon.root_counts_by_prefix, lexicon.ROOT_COUNTS_BY_PREFIX_SQL),
    (lexicon.child_counts, lexicon.CHILD_COUNTS_SQL),
    (lexicon.classify_nodes, lexicon.CLASSIFY_NODES_SQL),
    (lexicon.root_records, lexicon.ROOT_RECORDS_SQL),
    (lexicon.letter_pages, lexicon.LETTER_PAGES_SQL),
    (lexicon.roots_sorted_top, lexicon.ROOTS_SORTED_TOP_SQL),
    (lexicon.roots_distinct, lexicon.ROOTS_DISTINCT_SQL),
    (lookups.letter_lookup_batch, lookups.LETTER_LOOKUP_BATCH_SQL),
    (lookups.root_lookup_batch, lookups.ROOT_LOOKUP_BATCH_SQL),
    (lookups.root_lookup_with_sentinel, lookups.ROOT_LOOKUP_WITH_SENTINEL_SQL),
    (lookups.user_lookup_by_id_batch, lookups.USER_LOOKUP_BY_ID_BATCH_SQL),
    (lookups.user_lookup_by_name_batch, lookups.USER_LOOKUP_BY_NAME_BATCH_SQL),
    (accounts.users_list, accounts.USERS_LIST_SQL),
    (accounts.admin_users, accounts.ADMIN_USERS_SQL),
    (accounts.ambiguous_user_names, accounts.AMBIGUOUS_USER_NAMES_SQL),
    (accounts.next_id, accounts.NEXT_ID_SQL),
    (accounts.accounts_request_counts, accounts.ACCOUNTS_REQUEST_COUNTS_SQL),
    (accounts.check_credentials, accounts.CHECK_CREDENTIALS_SQL),
    (accounts.check_permissions, accounts.CHECK_PERMISSIONS_SQL),
    (accounts.credential_outcomes_by_name, accounts.CREDENTIAL_OUTCOMES_BY_NAME_SQL),
    (accounts.permission_outcomes_by_action, accounts.PERMISSION_OUTCOMES_BY_ACTION_SQL),
    (browse_log.browse_request_validation, browse_log.BROWSE_REQUEST_VALIDATION_SQL),
    (browse_log.serve_browse_log, browse_log.SERVE_BROWSE_LOG_SQL),
    (browse_log.popular_targets, browse_log.POPULAR_TARGETS_SQL),
    (graph.root_depths, graph.ROOT_DEPTHS_SQL),
    (lookups.lookup_misses, lookups.LOOKUP_MISSES_SQL),
    (accounts.user_activity, accounts.USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, folder, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck, sql))


WRITE_CASES = [
    (maintenance.users_insert, maintenance.USERS_INSERT_SQL),
    (maintenance.users_upsert, maintenance.USERS_UPSERT_SQL),
    (maintenance.users_delete, maintenance.USERS_DELETE_SQL),
    (maintenance.users_delete_legacy, maintenance.USERS_DELETE_LEGACY_SQL),
    (maintenance.apply_account_changes, maintenance.APPLY_ACCOUNT_CHANGES_SQL),
    (maintenance.apply_account_changes_resumable, maintenance.APPLY_ACCOUNT_CHANGES_SQL),
    (maintenance.apply_root_changes, maintenance.APPLY_ROOT_CHANGES_SQL),
    (maintenance.roots_insert, maintenance.ROOTS_INSERT_SQL),
    (maintenance.roots_upsert, maintenance.ROOTS_UPSERT_SQL),
    (maintenance.roots_delete, maintenance.ROOTS_DELETE_SQL),
    (maintenance.users_dedupe_rewrite, maintenance.USERS_DEDUPE_REWRITE_SQL),
    (maintenance.users_table_rewrite, maintenance.USERS_TABLE_REWRITE_SQL),
    (maintenance.roots_table_rewrite, maintenance.ROOTS_TABLE_REWRITE_SQL),
    (maintenance.letters_table_rewrite, maintenance.LETTERS_TABLE_REWRITE_SQL),
    (maintenance.account_changes_validation, maintenance.ACCOUNT_CHANGES_VALIDATION_SQL),
    (maintenance.root_changes_validation, maintenance.ROOT_CHANGES_VALIDATION_SQL),
    (maintenance.accounts_integrity_report, maintenance.ACCOUNTS_INTEGRITY_REPORT_SQL),
    (maintenance.roots_integrity_report, maintenance.ROOTS_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", WRITE_CASES, ids=[c[0].__name__ for c in WRITE_CASES])
def test_changes_match_oracle_sql(spark, folder, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck, sql))
