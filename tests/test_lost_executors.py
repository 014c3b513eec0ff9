"""Jobs must return the same result when completed stages are recomputed."""

import pytest

from ringback.plans.ingest.captures import ingest_captures
from ringback.plans.ingest.sql import RECORDS_OF_NEW_CAPTURES
from ringback.plans.network.sql import SHARED_CONTACTS
from ringback.plans.network.structure import pair_shared_contacts
from ringback.plans.pairs.runs import call_bursts
from ringback.plans.pairs.sql import BURSTS
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    ingest_captures: RECORDS_OF_NEW_CAPTURES,
    call_bursts: BURSTS,
    pair_shared_contacts: SHARED_CONTACTS,
}


@pytest.mark.usefixtures("small_keys_are_busy", "shuffle_output_keeps_vanishing")
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_lost_shuffle_output_does_not_change_results(spark, odd_tables, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(job(spark, odd_tables), odd_tables, SQL_BY_JOB[job])
