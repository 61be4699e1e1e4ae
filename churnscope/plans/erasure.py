"""Erasing the personal data of users who deleted their account.

Their events stay, under a pseudonym, so that churn models can still learn
from them.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import clean_events, filter_page
from churnscope.operators.joins import BROADCAST_MAX_ROWS
from churnscope.plans.history import VersionedTable
from churnscope.sources.tables import LISTEN_EVENTS, new_work_dir, read_table, table_path

log = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("first_name", "last_name", "location", "user_agent", "registration")


def forget_cancelled_users(events: DataFrame, max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``events`` with NULL personal data and a pseudonym on all rows of users
    who ever confirmed a cancellation; other rows stay as they are.

    A pseudonym is a hash of the user id and a secret drawn anew in each call.
    Nothing stores the secret, so nobody can work out a pseudonym from an id
    later. For the same reason the users to forget are never checkpointed, and
    the secret is a row of data, not a literal, which plans and event logs
    would show. Pseudonyms of two calls differ: store the result before using it
    twice."""
    secret = events.sparkSession.createDataFrame([(S.CANCEL_PAGE, secrets.token_hex(32))], f"{S.PAGE} string, _secret string")
    cancelled = filter_page(clean_events(events), S.CANCEL_PAGE).select(S.USER, S.PAGE).distinct()
    small = cancelled.count() <= max_broadcast
    pseudonym = F.sha2(F.concat("_secret", S.USER), 256).alias("_pseudonym")
    forgotten = cancelled.join(F.broadcast(secret), S.PAGE).select(S.USER, pseudonym)
    marked = events.join(F.broadcast(forgotten) if small else forgotten, S.USER, "left")
    is_forgotten = F.col("_pseudonym").isNotNull()
    erased = {c: F.when(~is_forgotten, F.col(c)) for c in PERSONAL_COLUMNS}
    erased[S.USER] = F.coalesce("_pseudonym", S.USER)
    return marked.withColumns(erased).select(*events.columns)


def forget_cancelled_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history without the personal data of cancelled users as the
    only version of a new history table, and return it.

    The stored history that was read is not part of that table and is never
    deleted here: whoever owns it must remove it to complete the erasure."""
    table = VersionedTable(spark, new_work_dir(spark, "erased-history"))
    table.write_version(forget_cancelled_users(read_table(spark, root, LISTEN_EVENTS)))
    log.warning("%s still holds the erased data; remove it once readers use %s", table_path(root, LISTEN_EVENTS), table.root)
    return table.current()
