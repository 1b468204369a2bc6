"""Star schema for BI reports: an alert fact table and dimensions with surrogate keys that are stable across loads."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.concurrency import run_concurrently
from watchfloor.functions.clock import week_start
from watchfloor.operators.enrich import add_derived_fields, select_roster_shifts
from watchfloor.operators.joins import lookup_join, union_sources
from watchfloor.operators.ordering import number_rows
from watchfloor.operators.quality import quarantined_alerts, filter_valid_alerts
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import (
    ALERT_SCHEMA,
    DATE,
    ENRICHED_ALERT_SCHEMA,
    INT,
    LONG,
    REJECTED_ALERT_SCHEMA,
    STRING,
    table,
)
from watchfloor.sources.partitioned import BatchTable
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.scratch import materialize
from watchfloor.sources.stores import TableStore


@dataclass(frozen=True)
class Dimension:
    """A dimension whose ``identity`` columns form its natural key, compared with null-safe equality."""

    name: str
    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema of the dimension table."""
        return table(
            **{self.key: LONG}, **dict.fromkeys(self.identity + self.attributes, STRING)
        )

    def member(self) -> Column:
        """Return the natural key as a struct for null-safe joins."""
        return F.struct(*self.identity).alias("member")

    def extend(
        self, existing_members: DataFrame, reference_data: DataFrame, facts: DataFrame
    ) -> DataFrame:
        """Merge members from the reference data and facts into the existing dimension (SCD Type 1).

        Existing members keep their surrogate keys, and members in ``reference_data`` take its attributes.
        """
        attribute_struct = F.struct(F.lit(True).alias("is_described"), *self.attributes)
        candidates = union_sources(
            existing_members.select(
                *self.identity, self.key, attribute_struct.alias("was")
            ),
            reference_data.select(*self.identity, attribute_struct.alias("now")),
            facts.select(*self.identity).distinct(),
        )
        latest_attributes = F.coalesce(F.max("now"), F.max("was")).alias("described")
        members = materialize(
            candidates.groupBy(*self.identity).agg(
                F.max(self.key).alias(self.key), latest_attributes
            )
        )
        max_key = existing_members.agg(F.coalesce(F.max(self.key), F.lit(0))).scalar()
        new_members = number_rows(members.filter(F.isnull(self.key)), *self.identity)
        keyed_members = union_sources(
            members.dropna(subset=[self.key]),
            new_members.withColumn(self.key, max_key + F.col("position")),
        )
        return keyed_members.select(
            self.key, *self.identity, *(f"described.{name}" for name in self.attributes)
        )


ASSETS = Dimension(
    "dim_asset",
    "asset_key",
    ("asset_id",),
    ("asset_criticality", "business_unit", "region"),
)
ANALYSTS = Dimension(
    "dim_analyst", "analyst_key", ("assigned_analyst",), ("analyst_shift",)
)
RULES = Dimension("dim_rule", "rule_key", ("source_system", "alert_type"))
DIMENSIONS = (ASSETS, ANALYSTS, RULES)

DIM_DATE = table(
    date_key=INT, alert_date=DATE, week_start=DATE, month_start=DATE, iso_weekday=INT
)
_DIMENSION_COLUMNS = {
    name for dimension in DIMENSIONS for name in dimension.schema.names
}
FACT = table(
    *(field for field in ENRICHED_ALERT_SCHEMA if field.name not in _DIMENSION_COLUMNS),
    date_key=INT,
    **{dimension.key: LONG for dimension in DIMENSIONS},
)

_DATE_KEY_EXPR = "year(alert_date) * 10000 + month(alert_date) * 100 + day(alert_date)"


class StarSchema:
    """A date-partitioned ``fact_alerts`` table, its four dimensions and a ``quarantine`` table in one directory.

    A given ``batch_id`` must always identify the same rows. To recover from a failure, resubmit the batch.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.policy = policy
        self.facts = BatchTable(spark, f"{output_dir}/fact_alerts", FACT)
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", REJECTED_ALERT_SCHEMA
        )
        self.dimensions = AtomicTableSet(spark, f"{output_dir}/dimensions")

    def submit(
        self, batch_id: int, alerts: DataFrame, assets: DataFrame, roster: DataFrame
    ) -> None:
        """Load a batch of landing alerts. Dimensions are published first to preserve referential integrity."""
        facts = add_derived_fields(
            filter_valid_alerts(alerts, self.policy.quality_rules), self.policy
        )
        reference_tables = {
            ASSETS: assets,
            ANALYSTS: select_roster_shifts(roster),
            RULES: facts.limit(0),
        }

        def upsert_dimension(store: TableStore, dimension: Dimension) -> None:
            store.write(
                dimension.name,
                dimension.extend(
                    self._members(dimension), reference_tables[dimension], facts
                ),
            )

        with self.dimensions.publish() as store:
            run_concurrently(
                self.spark,
                *(
                    partial(upsert_dimension, store, dimension)
                    for dimension in DIMENSIONS
                ),
                lambda: store.write(
                    "dim_date",
                    _build_date_dimension(
                        self.dimensions.read("dim_date", DIM_DATE), facts
                    ),
                ),
                lambda: self.quarantine.write(
                    batch_id, quarantined_alerts(alerts, self.policy.quality_rules)
                ),
            )
        keyed_facts = facts.withColumn("date_key", F.expr(_DATE_KEY_EXPR))
        for dimension in DIMENSIONS:
            key_lookup = self._members(dimension).select(
                dimension.member(), dimension.key
            )
            keyed_facts = lookup_join(
                keyed_facts.select("*", dimension.member()), key_lookup, ["member"]
            ).drop("member")
        self.facts.write(batch_id, keyed_facts)

    def read(self) -> DataFrame:
        """Join the facts to their dimensions and return the keys, ten source columns and dimension attributes."""
        facts = self.facts.read()
        date_keys = self.dimensions.read("dim_date", DIM_DATE).select("date_key")
        denormalized = lookup_join(facts, date_keys, ["date_key"], "inner")
        for dimension in DIMENSIONS:
            denormalized = lookup_join(
                denormalized, self._members(dimension), [dimension.key], "inner"
            )
        key_columns = [dimension.key for dimension in DIMENSIONS]
        return denormalized.select(
            "date_key",
            *key_columns,
            *ALERT_SCHEMA.names,
            *ASSETS.attributes,
            *ANALYSTS.attributes,
        )

    def _members(self, dimension: Dimension) -> DataFrame:
        return self.dimensions.read(dimension.name, dimension.schema)


def _build_date_dimension(existing_dates: DataFrame, facts: DataFrame) -> DataFrame:
    date_range = (
        existing_dates.select("alert_date")
        .union(facts.select("alert_date"))
        .selectExpr(
            "min(alert_date) AS first",
            "datediff(max(alert_date), min(alert_date)) AS days",
        )
    )
    dates = date_range.selectExpr(
        "first", "explode(sequence(0, days)) AS day"
    ).selectExpr("first + day AS alert_date")
    return dates.select(
        F.expr(_DATE_KEY_EXPR).alias("date_key"),
        "alert_date",
        week_start("alert_date").alias("week_start"),
        F.trunc("alert_date", "month").alias("month_start"),
        (F.weekday("alert_date") + 1).alias("iso_weekday"),
    )
