"""Jobs that load raw JSON: users JSON lines and lexicon import documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.plans.maintenance import change_roots, table
from shoresh.schemas import LETTER_COLUMNS, LETTERS, ROOT_COLUMNS, ROOTS, USER_COLUMNS, USERS
from shoresh.session import checkpointed
from shoresh.sources import raw_json
from shoresh.sources.json_table import JsonTable
from shoresh.sources.tables import read_table


def accounts_load_json_lines(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Parse raw user lines under the users schema, quarantine bad lines, write the users table.

    Returns the parsed records with the file name and line number they came from.
    """
    # One parse of every line, kept in the checkpoint folder for the two writes and the result.
    classified = checkpointed(raw_json.classify_user_lines(read_table(spark, folder, "account_lines")))
    records, quarantine = raw_json.split_user_lines(classified)
    store = table(spark, location, "users", USERS)
    JsonTable(spark, store.location + "_quarantine", quarantine.schema).replace(quarantine)
    store.replace(records.select(*USER_COLUMNS))
    return records.select("file_name", "line_no", *USER_COLUMNS)


def account_lines_quality(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every raw user line that is not a clean record, with all the reasons that apply."""
    report = raw_json.user_line_reasons(read_table(spark, folder, "account_lines"))
    return table(spark, location, "account_lines_quality", report.schema).replace(report)


def lexicon_files_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of each raw lexicon import file and the records it yields."""
    return raw_json.document_shapes(read_table(spark, folder, "lexicon_files"))


def lexicon_import_roots(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Records of the roots import files; bad files quarantined; records appended to the current roots table."""
    records, quarantine = raw_json.parse_roots(read_table(spark, folder, "lexicon_files"))
    store = table(spark, location, "roots", ROOTS)
    JsonTable(spark, store.location + "_quarantine", quarantine.schema).replace(quarantine)
    records = checkpointed(records)
    change_roots(spark, folder, store.location, lambda stored: stored.unionByName(records.select(*ROOT_COLUMNS)))
    return records.select("file_name", *ROOT_COLUMNS)


def lexicon_import_letters(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Records of the letters import files; bad files quarantined; the letters table written."""
    records, quarantine = raw_json.parse_letters(read_table(spark, folder, "lexicon_files"))
    store = table(spark, location, "letters", LETTERS)
    JsonTable(spark, store.location + "_quarantine", quarantine.schema).replace(quarantine)
    store.replace(records.select(*LETTER_COLUMNS))
    return records.select("file_name", *LETTER_COLUMNS).where(F.lit(True))
