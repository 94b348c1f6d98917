"""Access control: column-level policies by persona and tag, and row-level security by grant.

These are transformations for views. They don't restrict direct access to the underlying files.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.privacy import MASKS, make_tokenizer
from tillhouse.functions.records import blank_to_null
from tillhouse.operators.merge import union_all
from tillhouse.plans.revenue import revenue_measures, summed_measures

CLEAR = "clear"
MASKED = "masked"
TOKENIZED = "tokenized"
DENIED = "denied"


@dataclass(frozen=True)
class AccessPolicy:
    """PII tags and access rules for each persona.

    ``tags`` maps each table's PII columns to their PII type, a key of ``MASKS``. Tables are named
    ``<layer>.<name>``, or just ``<layer>`` when one table represents the whole layer.
    ``personas`` maps each persona to its treatment per layer; access is denied by default. Only
    the personas in ``see_all_rows`` bypass the row-level grants on payments.
    """

    tags: Mapping[str, Mapping[str, str]]
    personas: Mapping[str, Mapping[str, str]]
    see_all_rows: Collection[str] = ()

    def __post_init__(self) -> None:
        treatments = {
            treatment
            for layers in self.personas.values()
            for treatment in layers.values()
        }
        if unknown := treatments - {CLEAR, MASKED, TOKENIZED, DENIED}:
            raise ValueError(f"Unknown treatments: {sorted(unknown)}")
        if unknown := {
            tag for tags in self.tags.values() for tag in tags.values()
        } - set(MASKS):
            raise ValueError(f"Unknown kinds of personal data: {sorted(unknown)}")

    def treatment(self, persona: str, table: str) -> str:
        return self.personas.get(persona, {}).get(table.partition(".")[0], DENIED)

    def personal_columns(self, df: DataFrame, table: str) -> dict[str, str]:
        """Return the PII columns and their tags, matching names case-insensitively like Spark.

        Raises ``ValueError`` if a tagged column is missing, since a typo or a rename would
        otherwise leave it unprotected.
        """
        tags = {name.lower(): tag for name, tag in self.tags.get(table, {}).items()}
        if missing := set(tags) - {name.lower() for name in df.columns}:
            raise ValueError(f"{table} lacks the tagged columns {sorted(missing)}")
        return {name: tags[name.lower()] for name in df.columns if name.lower() in tags}


_UPLOAD_TAGS = {"payer_account": "number", "memo": "free_text"}
_CUSTOMER_TAG = {"customer_id": "number"}

# Policy for one table per layer: uploads, customer profiles and the fact table.
STANDARD_POLICY = AccessPolicy(
    tags={
        "bronze": _UPLOAD_TAGS,
        "silver": {
            "full_name": "name",
            "email": "email",
            "phone": "number",
            "birth_date": "birth_date",
        },
    },
    personas={
        "platform": {"bronze": CLEAR, "silver": CLEAR, "gold": CLEAR},
        "analyst": {"silver": MASKED, "gold": MASKED},
        "scientist": {"silver": TOKENIZED},
        "bi": {"gold": CLEAR},
    },
    see_all_rows=("platform",),
)

# Policy for the persisted data lake tables.
LAKE_POLICY = replace(
    STANDARD_POLICY,
    tags={
        "bronze.uploads": _UPLOAD_TAGS
        | _CUSTOMER_TAG
        | {"corrupt_record": "free_text"},
        "silver.card_money_in": _CUSTOMER_TAG,
        "silver.account_money_in": _CUSTOMER_TAG,
        "silver.customer_profiles": _CUSTOMER_TAG,
        "gold.fact_money_in": _CUSTOMER_TAG,
        "gold.dim_customer": _CUSTOMER_TAG,
        "gold.dim_customer_keyed": _CUSTOMER_TAG,
    },
)


def mask_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Mask each tagged column according to its PII type."""
    return df.withColumns({name: MASKS[tag](F.col(name)) for name, tag in tags.items()})


def tokenize_columns(
    df: DataFrame, columns: Iterable[str], secret: str | None = None
) -> DataFrame:
    """Tokenize ``columns`` using ``secret``, which defaults to the configured secret."""
    tokenize = make_tokenizer(df.sparkSession, secret)
    return df.withColumns({name: tokenize(F.col(name)) for name in columns})


def apply_persona_policy(
    df: DataFrame,
    table: str,
    persona: str,
    policy: AccessPolicy,
    secret: str | None = None,
) -> DataFrame:
    """Apply the persona's treatment for ``table``, raising ``PermissionError`` if it is denied."""
    treatment = policy.treatment(persona, table)
    if treatment == CLEAR:
        return df
    if treatment == MASKED:
        return mask_columns(df, policy.personal_columns(df, table))
    if treatment == TOKENIZED:
        return tokenize_columns(df, policy.personal_columns(df, table), secret)
    raise PermissionError(f"{persona!r} has no access to {table!r}")


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temp view and return the view. No data is copied."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def register_persona_views(
    layers: Mapping[str, DataFrame], policy: AccessPolicy, secret: str | None = None
) -> DataFrame:
    """Create the view ``<persona>_<layer>`` wherever the policy allows it.

    Returns an access summary per persona and layer, computed from the views themselves: the number
    of visible rows and of protected and cleartext PII values.
    """

    def register_and_summarize(persona: str, layer: str) -> DataFrame:
        df = layers[layer]
        treatment = policy.treatment(persona, layer)
        view_name = f"{persona}_{layer}"
        if treatment == DENIED:
            df.sparkSession.catalog.dropTempView(view_name)
            visible_rows = df.where("false")
        else:
            visible_rows = register_temp_view(
                apply_persona_policy(df, layer, persona, policy, secret), view_name
            )
        count_exprs = (f"count({name})" for name in policy.personal_columns(df, layer))
        pii_count_sql = " + ".join(["0L", *count_exprs])
        return visible_rows.selectExpr(
            f"'{persona}' AS persona",
            f"'{layer}' AS layer",
            f"'{treatment}' AS treatment",
            "count(*) AS visible_rows",
            f"{'0L' if treatment == CLEAR else pii_count_sql} AS protected_values",
            f"{pii_count_sql if treatment == CLEAR else '0L'} AS clear_values",
        )

    return union_all(
        register_and_summarize(persona, layer)
        for persona in policy.personas
        for layer in layers
    )


def tokenize_payments(payments: DataFrame, secret: str | None = None) -> DataFrame:
    """Tokenize the customer ID of Silver payments and drop all other payer attributes."""
    return tokenize_columns(payments, ["customer_id"], secret).selectExpr(
        "source_system",
        "transaction_id",
        "customer_id AS customer_token",
        "transaction_date",
        "currency",
        "amount",
    )


def tokenize_customers(customers: DataFrame, secret: str | None = None) -> DataFrame:
    """Tokenize customer IDs and emails, using the same tokens as ``tokenize_payments``.

    Emails are normalised first so that customers who share an address get the same email token.
    """
    normalised = customers.withColumn("email", F.lower(blank_to_null(F.col("email"))))
    return tokenize_columns(normalised, ["customer_id", "email"], secret).selectExpr(
        "customer_id AS customer_token", "email AS email_token", "segment", "region"
    )


def resolve_entitlements(grants: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct (principal, company) pairs granted by company ID or by region."""
    grants = grants.where("principal_name IS NOT NULL")
    region_grants = grants.select("principal_name", "region").distinct()
    by_region = region_grants.join(
        companies.select("company_id", "region"), "region"
    ).drop("region")
    return (
        grants.select("principal_name", "company_id")
        .dropna()
        .unionByName(by_region)
        .distinct()
    )


def filter_visible_payments(
    fact: DataFrame, grants: DataFrame, companies: DataFrame, principal: str
) -> DataFrame:
    """Return the fact rows that ``principal`` is entitled to, or no rows if they have no grant."""
    entitlements = resolve_entitlements(
        grants.where(F.col("principal_name") == principal), companies
    )
    return fact.join(entitlements, "company_id", "left_semi").select(fact.columns)


def revenue_by_principal(
    fact: DataFrame, grants: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue for every principal over the companies they are entitled to.

    Payments are pre-aggregated by company so that the join doesn't fan them out per principal.
    """
    month = month_key("transaction_date_sk").alias("month_key")
    return (
        fact.groupBy("company_id", month)
        .agg(*revenue_measures())
        .join(resolve_entitlements(grants, companies), "company_id")
        .groupBy("principal_name", "month_key")
        .agg(F.count("*").alias("companies"), *summed_measures())
    )
