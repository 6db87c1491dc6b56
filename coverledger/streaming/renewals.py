"""Incrementally update the status of expiring policies as policies and renewals arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.operators.joins import skew_join
from coverledger.plans.publishing.snapshots import month_folder
from coverledger.plans.renewals import matching
from coverledger.plans.renewals.follow_up import payment_due, renewal_status
from coverledger.plans.renewals.matching import CUSTOMER_KEY, CUSTOMER_YEAR_KEY
from coverledger.sources.incremental import BatchLog, KeyedTable
from coverledger.sources.storage import materialize
from coverledger.streaming.arrivals import process_available_batches

STATUS_SCHEMA: schemas.Schema = {
    "entry_id": "bigint",
    "end_date": "date",
    "payment_due": "date",
    "renewal_entry_id": "bigint",
    "renewed_amount": "bigint",
    "renewal_status": "string",
}

# Each fact row is either an expiring policy or a customer's earliest renewal per year within one batch directory.
_FACT_SCHEMA: schemas.Schema = {
    CUSTOMER_KEY: "string",
    "renewal_year": "int",
    "entry_id": "bigint",
    "end_date": "date",
    "renewal": "struct<start_date:date,entry_id:bigint,amount:bigint>",
}


def update_renewal_statuses(
    arriving: DataFrame, root: str, settings: Settings
) -> DataFrame:
    """Process all available ledger rows and return the stored status of every expiring policy.

    Each micro-batch upserts only the policies it contains or has a renewal for. History is stored in a table
    rather than in per-customer state, where a hot key such as a placeholder name could overload a single task.
    The table is partitioned by renewal year, so a batch reads only the affected years regardless of history size.
    Each run month tracks a different set of policies and uses its own directory.
    """
    spark, root = arriving.sparkSession, f"{root}/{month_folder(settings.run_date)}"
    fact_log = BatchLog(
        spark,
        f"{root}/facts",
        _FACT_SCHEMA,
        fold=_deduplicate_renewals,
        partition_by="renewal_year",
    )
    status_table = KeyedTable(
        spark, f"{root}/renewal_statuses", STATUS_SCHEMA, ["entry_id"]
    )
    new_facts = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal new_facts
        expiring_policies = matching.dated_policies(
            batch.filter(matching.is_expiring(settings)), settings
        )
        batch_facts = expiring_policies.select(
            *CUSTOMER_YEAR_KEY, "entry_id", "end_date"
        ).unionByName(
            matching.first_renewal_per_year(batch, settings), allowMissingColumns=True
        )
        new_facts = materialize(batch_facts, replacing=new_facts)
        fact_log.append(new_facts, batch_id)
        years = [
            row.renewal_year
            for row in new_facts.select("renewal_year").distinct().collect()
        ]
        stored_facts = fact_log.read().filter(F.col("renewal_year").isin(years))
        status_table.replace(_statuses_touched_by(new_facts, stored_facts, settings))

    if status_table.next_number():
        _refresh_statuses_for_run_date(status_table, settings)
    process_available_batches(arriving, root, process_batch)
    return status_table.read()


def _refresh_statuses_for_run_date(
    status_table: KeyedTable, settings: Settings
) -> None:
    """Recompute stale statuses for the run date, since policies become due or overdue even without new data."""
    stale_statuses = status_table.read().filter(
        F.col("renewal_status") != renewal_status(settings)
    )
    if not stale_statuses.isEmpty():
        status_table.replace(
            stale_statuses.withColumn("renewal_status", renewal_status(settings))
        )


def _statuses_touched_by(
    new_facts: DataFrame, facts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute statuses for policies that are new or have a renewal in the current batch."""
    renewal_keys = new_facts.filter("renewal IS NOT NULL").select(*CUSTOMER_YEAR_KEY)
    affected_policies = skew_join(
        _select_policies(facts), renewal_keys, CUSTOMER_YEAR_KEY, "left_semi"
    ).unionByName(
        skew_join(
            _select_policies(new_facts), renewal_keys, CUSTOMER_YEAR_KEY, "left_anti"
        )
    )
    relevant_facts = skew_join(
        facts,
        new_facts.select(*CUSTOMER_YEAR_KEY).distinct(),
        CUSTOMER_YEAR_KEY,
        "left_semi",
    )
    joined = matching.with_renewals(
        affected_policies, _select_best_renewals(relevant_facts)
    )
    return joined.withColumns(
        {
            "payment_due": payment_due(settings),
            "renewal_status": renewal_status(settings),
        }
    )


def _deduplicate_renewals(facts: DataFrame) -> DataFrame:
    return _select_policies(facts).unionByName(
        _select_best_renewals(facts), allowMissingColumns=True
    )


def _select_policies(facts: DataFrame) -> DataFrame:
    return facts.filter("entry_id IS NOT NULL").drop("renewal")


def _select_best_renewals(facts: DataFrame) -> DataFrame:
    return (
        facts.filter("renewal IS NOT NULL")
        .groupBy(*CUSTOMER_YEAR_KEY)
        .agg(F.min("renewal").alias("renewal"))
    )
