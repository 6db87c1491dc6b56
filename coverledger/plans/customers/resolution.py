"""Entity resolution: identify the policies that belong to the same customer.

The customer key produces both false negatives (typos, missing birth dates) and false positives
(shared or placeholder names). Entity resolution uses additional attributes, in three steps.

1. Assign each policy a *profile* based on its strongest evidence (see :func:`_with_profile`).
2. Link profiles that share a birth date, phone or number plate and have names within an edit distance of 1.
   Link an unnamed profile to a named customer if only that customer has its phone or plate.
3. Merge linked profiles into one customer, but never merge different birth dates.

Matching depends only on rows that share a name, birth date, phone or plate, so unrelated sales never affect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import IdentityRules, Settings
from coverledger.functions.columns import first_match
from coverledger.functions.keys import normalize_name, plate_key, without_zeros
from coverledger.operators.components import connected_components, star_edges
from coverledger.operators.joins import skew_join
from coverledger.operators.near_matches import one_edit_pairs
from coverledger.plans.renewals import matching
from coverledger.sources.storage import materialize

_EXPLODE_CONTACTS_EXPR = "explode(array_compact(array(phone, plate))) AS contact"


def find_similar_insured_names(sales: DataFrame) -> DataFrame:
    """Return pairs of normalized names with the same birth date and an edit distance of 1."""
    names = sales.filter("insured_dob IS NOT NULL").select(
        "insured_dob", normalize_name("insured_name").alias("name")
    )
    policy_counts = (
        names.filter("name <> ''")
        .groupBy("insured_dob", "name")
        .agg(F.count("*").alias("policies"))
    )
    return one_edit_pairs(materialize(policy_counts), "insured_dob", "name").selectExpr(
        "a.insured_dob",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.policies AS policies_a",
        "b.policies AS policies_b",
    )


def resolve_customers(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return each sale with its ``customer_id`` (the customer's minimum ``entry_id``), ``birth_date`` and ``policies``.

    ``evidence`` is the sale's own strongest identifier: ``birth_date``, ``distinctive_name``, ``contact`` or ``none``.
    """
    records = materialize(
        _with_profile(_extract_identity_fields(sales, settings.identity))
    )
    clustered = skew_join(
        records,
        materialize(
            _split_components_by_birth_date(_find_profile_components(records), records)
        ),
        "node",
        "left",
    )
    assignments = clustered.selectExpr(
        "entry_id", "evidence", "birth_date", "coalesce(person, node) AS person"
    )
    customers = assignments.groupBy("person").agg(
        F.min("entry_id").alias("customer_id"),
        F.max("birth_date").alias("birth_date"),
        F.count("*").alias("policies"),
    )
    resolved = skew_join(assignments.drop("birth_date"), customers, "person")
    return resolved.select(
        "entry_id", "customer_id", "birth_date", "policies", "evidence"
    )


def resolved_renewals(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return policies whose renewal differs between entity resolution and customer key matching.

    ``change`` is ``found`` if key matching misses the renewal, ``dropped`` if the key-matched renewal belongs
    to another customer, and ``replaced`` if the two methods match different renewals.
    """
    customers = resolve_customers(sales, settings).selectExpr(
        "entry_id", f"customer_id AS {matching.CUSTOMER_KEY}"
    )
    policy_cols = [
        "entry_id",
        "line",
        "sale_channel",
        "start_date",
        "end_date",
        "amount",
    ]
    policies = materialize(
        matching.filter_renewable(sales, settings)
        .select(*policy_cols)
        .join(customers, "entry_id")
    )
    resolved_matches = matching.match_policy_renewals(policies, settings).selectExpr(
        "entry_id",
        f"{matching.CUSTOMER_KEY} AS customer_id",
        "end_date",
        "renewal_entry_id",
        "renewed_amount",
    )
    key_matches = matching.match_policy_renewals(sales, settings).selectExpr(
        "entry_id", "renewal_entry_id AS keyed_entry_id"
    )
    change_type = first_match(
        [
            (F.isnull("keyed_entry_id"), "found"),
            (F.isnull("renewal_entry_id"), "dropped"),
        ],
        "replaced",
    )
    changed = resolved_matches.join(key_matches, "entry_id").filter(
        "renewal_entry_id IS DISTINCT FROM keyed_entry_id"
    )
    return changed.withColumn("change", change_type)


def _extract_identity_fields(sales: DataFrame, rules: IdentityRules) -> DataFrame:
    """Extract identity fields, nulling placeholder names. Phones and plates are only compared, so they are hashed."""
    contact_cols = {
        "phone": without_zeros("customer_phone"),
        "plate": plate_key("plate"),
    }
    records = sales.withColumns(contact_cols).select(
        "entry_id",
        "insured_dob",
        normalize_name("insured_name").alias("name"),
        *(
            F.when(F.isnotnull(column), F.xxhash64(F.lit(column), column)).alias(column)
            for column in contact_cols
        ),
    )
    name = F.col("name")
    return materialize(
        records.withColumn(
            "name", F.when(~name.isin("", *rules.placeholder_names), name)
        )
    )


def _with_profile(records: DataFrame) -> DataFrame:
    """Add ``evidence``, ``birth_date`` and the profile ID ``node``.

    Profiles are keyed by name and birth date. An unambiguous name is sufficient and inherits its only known
    birth date. Other policies need a phone or plate in the key, or else get a singleton profile.
    """
    contact = F.coalesce("plate", "phone")
    is_distinctive = F.col("is_distinctive")
    evidence = first_match(
        [
            (F.isnotnull("name") & F.isnotnull("insured_dob"), "birth_date"),
            (is_distinctive, "distinctive_name"),
            (F.isnotnull(contact), "contact"),
        ],
        "none",
    )
    classified = skew_join(
        records, _find_unambiguous_names(records), "name", "left"
    ).withColumns(
        {
            "evidence": evidence,
            "birth_date": F.coalesce(
                "insured_dob", F.when(is_distinctive, F.col("only_dob"))
            ),
        }
    )
    profile_id = F.xxhash64(
        "name",
        "birth_date",
        F.when(F.col("evidence") == "contact", contact),
        F.when(F.col("evidence") == "none", F.col("entry_id")),
    )
    output_cols = [
        "entry_id",
        "name",
        "is_distinctive",
        "birth_date",
        "phone",
        "plate",
        "evidence",
    ]
    return classified.select(*output_cols, profile_id.alias("node"))


def _find_unambiguous_names(records: DataFrame) -> DataFrame:
    """Return names that identify a single person, each with its only known birth date.

    A name with multiple birth dates, phones or plates may belong to several people, so it cannot be a match key alone.
    """
    has_no_conflicts = " AND ".join(
        f"min({column}) <=> max({column})"
        for column in ("insured_dob", "phone", "plate")
    )
    return (
        records.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.min("insured_dob").alias("only_dob"),
            F.expr(has_no_conflicts).alias("is_distinctive"),
        )
        .filter("is_distinctive")
    )


def _find_profile_components(records: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each linked profile."""
    named = records.filter("name IS NOT NULL")
    blocking_keys = "explode(array_compact(array(bigint(unix_date(birth_date)), phone, plate))) AS clue"
    spellings = (
        named.selectExpr("node", "name", blocking_keys)
        .groupBy("clue", "name")
        .agg(F.min("node").alias("node"))
    )
    fuzzy_edges = one_edit_pairs(materialize(spellings), "clue", "name").selectExpr(
        "a.node AS a", "b.node AS b"
    )
    # An unambiguous name has exactly one profile, so only ambiguous names need exact-match edges.
    exact_edges = star_edges(
        named.filter("is_distinctive IS NULL").selectExpr("node", "name", blocking_keys)
    )
    named_components = materialize(
        connected_components(exact_edges.unionByName(fuzzy_edges))
    )

    # Families share phones, so an unnamed profile must also match on birth date if it has one.
    contacts = records.selectExpr("*", _EXPLODE_CONTACTS_EXPR)
    unnamed_keys = contacts.filter("name IS NULL").selectExpr(
        "node", "xxhash64(contact, birth_date) AS clue"
    )
    named_keys = contacts.filter("name IS NOT NULL").selectExpr(
        "node",
        "explode(array(xxhash64(contact), xxhash64(contact, birth_date))) AS clue",
    )
    unique_matches = (
        skew_join(
            skew_join(named_keys, unnamed_keys.select("clue").distinct(), "clue"),
            named_components,
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
        .groupBy("clue")
        .agg(F.min("component").alias("component"), F.max("component").alias("last"))
        .filter("component = last")
    )
    unnamed_components = (
        skew_join(unnamed_keys, unique_matches, "clue")
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    return named_components.unionByName(unnamed_components)


def _split_components_by_birth_date(
    components: DataFrame, records: DataFrame
) -> DataFrame:
    """Assign each linked profile a ``person`` ID: its component, unless the component has conflicting birth dates.

    Conflicting components are split by birth date, and their profiles with no known birth date become singletons.
    """
    profiles = materialize(components.join(_infer_birth_dates(records), "node", "left"))
    conflicts = profiles.groupBy("component").agg(
        F.expr("min(birth_date) < max(birth_date) AS disputed")
    )
    split_id = "if(birth_date IS NULL, node, xxhash64(component, birth_date))"
    return skew_join(profiles, conflicts, "component").selectExpr(
        "node", f"if(disputed, {split_id}, component) AS person"
    )


def _infer_birth_dates(records: DataFrame) -> DataFrame:
    """Return each profile's birth date, inferring missing ones from a unique match on name plus phone or plate."""
    ambiguous = records.filter(
        "name IS NOT NULL AND is_distinctive IS NULL"
    ).selectExpr("*", _EXPLODE_CONTACTS_EXPR)
    dob_ranges = ambiguous.groupBy("name", "contact").agg(
        F.min("birth_date").alias("low"), F.max("birth_date").alias("high")
    )
    inferred = skew_join(
        ambiguous.filter("birth_date IS NULL"), dob_ranges, ["name", "contact"]
    )
    known = records.filter("birth_date IS NOT NULL").selectExpr(
        "node", "birth_date AS low", "birth_date AS high"
    )
    candidates = known.unionByName(inferred.select(*known.columns))
    return candidates.groupBy("node").agg(
        F.expr("if(min(low) = max(high), min(low), NULL) AS birth_date")
    )
