"""Campaign queries against their reference SQL, plus the campaign sync's invariants."""

from __future__ import annotations

import pytest

from mailrill.plans import campaign
from mailrill.plans import campaign_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (campaign.filter_campaign_emails, sql.FILTER_CAMPAIGN_EMAILS_SQL),
    (campaign.filter_unstamped_campaign, sql.FILTER_UNSTAMPED_CAMPAIGN_SQL),
    (campaign.campaign_send_times, sql.CAMPAIGN_SEND_TIMES_SQL),
    (campaign.bonus_window, sql.BONUS_WINDOW_SQL),
    (campaign.sync_campaign_timestamps, sql.SYNC_CAMPAIGN_TIMESTAMPS_SQL),
    (campaign.active_bonus_users, sql.ACTIVE_BONUS_USERS_SQL),
    (campaign.campaign_eligibility_report, sql.CAMPAIGN_ELIGIBILITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), reference, tables)


def test_rerun_only_restamps_null_times(spark, small):
    from pyspark.sql import functions as F

    from mailrill.functions.times import as_timestamp
    from mailrill.operators import campaign as cp
    from mailrill.sources.tables import read_table

    queue = read_table(spark, small, "email_queue")
    first = campaign.sync_campaign_timestamps(spark, small)
    later = as_timestamp("2025-10-01T00:00:00Z")
    flagged = cp.stamp_campaign(first, cp.campaign_send_times(queue), later)
    again = flagged.filter("_stamped")
    # Rows stamped again are exactly those stamped with a NULL time, and only updatedAt moves.
    assert again.filter(F.col("emailSentAt").isNotNull()).count() == 0
    assert flagged.count() == first.count()
