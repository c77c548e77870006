"""Login and access audits applied to streams, one output row per distinct attempt or request.

The de-duplication state remembers every id seen, as the audits require for copies logged
any time apart; the accounts table is a fixed snapshot joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoresh.operators import access


def login_audit(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Credential status of each distinct attempt in the stream."""
    return access.check_credentials(attempts, accounts)


def access_audit(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Permission decision of each distinct request in the stream."""
    return access.check_permissions(requests, accounts)
