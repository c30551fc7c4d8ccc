"""Build every model from bronze, check them, and publish the marts only when
no error-level check fails.

The validated layer is the expensive part (a shuffle for deduplication) and
feeds four models and several checks, so it is stored once; the
aggregated marts are checkpointed too, and the price fact stays a cheap
projection of the stored layer. All 29 checks run before anything is
written; publication replaces all marts together, so readers never see marts
of two builds.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import quality as Q
from pricemart.plans import models as M
from pricemart.sources.versions import Change, VersionedTables
from pricemart.tables import checkpoint_root, stored

log = logging.getLogger(__name__)

MARTS = ["dim_product", "dim_location", "dim_station", "fact_price", "weekly_summary"]

# Categories a product may have.
CATEGORIES = ["Gás veicular", "Combustíveis líquidos"]


@dataclass
class Models:
    states: DataFrame
    staged: DataFrame
    validated: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_station: DataFrame
    fact_price: DataFrame
    weekly_summary: DataFrame

    def marts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MARTS}


@dataclass
class BuildResult:
    report: DataFrame
    published: bool
    models: Models


def build_models(bronze: DataFrame, states: DataFrame) -> Models:
    """All models over `bronze`, with the shared and aggregated ones materialised."""
    checkpoint_root(bronze.sparkSession)
    staged = M.stage_observations(bronze)
    validated = stored(M.validate_observations(staged), "validated")
    return Models(
        states=states,
        staged=staged,
        validated=validated,
        dim_product=M.dim_product(validated).checkpoint(),
        dim_location=M.dim_location(validated, states).checkpoint(),
        dim_station=M.dim_station(validated).checkpoint(),
        fact_price=M.fact_price(validated),
        weekly_summary=M.weekly_summary(M.located_facts(validated, states)).checkpoint(),
    )


def quality_report(m: Models, negative_limit: float = 0.05, exclusion_limit: float = 0.05) -> DataFrame:
    """The 29 checks of a build as one report frame."""
    checks: list[DataFrame] = []
    checks += Q.checks_from_nulls("states", Q.null_counts(m.states, ["state"]), ["state"])
    checks.append(Q.check("states", "unique:state", Q.unique_violations(m.states, "state")))
    checks += Q.checks_from_nulls("staged", Q.null_counts(m.staged, ["observed_on"]), ["observed_on"])
    v_nulls = Q.null_counts(m.validated, ["observation_id", "sale_price", "tax_id"])
    checks += Q.checks_from_nulls("validated", v_nulls, ["observation_id"])
    checks.append(Q.check("validated", "unique:observation_id", Q.unique_violations(m.validated, "observation_id")))
    checks += Q.checks_from_nulls("validated", v_nulls, ["sale_price", "tax_id"])
    checks.append(
        Q.check("validated", "negative_margin_share", Q.negative_margin_share(m.validated, negative_limit), Q.WARN)
    )
    checks += Q.checks_from_nulls("dim_product", Q.null_counts(m.dim_product, ["product"]), ["product"])
    checks.append(Q.check("dim_product", "unique:product", Q.unique_violations(m.dim_product, "product")))
    checks.append(
        Q.check("dim_product", "accepted:category", Q.accepted_values_violations(m.dim_product, "category", CATEGORIES))
    )
    l_nulls = Q.null_counts(m.dim_location, ["location_id", "region"])
    checks += Q.checks_from_nulls("dim_location", l_nulls, ["location_id"])
    checks.append(Q.check("dim_location", "unique:location_id", Q.unique_violations(m.dim_location, "location_id")))
    checks += Q.checks_from_nulls("dim_location", l_nulls, ["region"])
    checks.append(
        Q.check("dim_location", "combination:state,city", Q.combination_violations(m.dim_location, ["state", "city"]))
    )
    checks += Q.checks_from_nulls("dim_station", Q.null_counts(m.dim_station, ["tax_id"]), ["tax_id"])
    checks.append(Q.check("dim_station", "unique:tax_id", Q.unique_violations(m.dim_station, "tax_id")))
    f_nulls = Q.null_counts(m.fact_price, ["observation_id", "sale_price", "location_id"])
    checks += Q.checks_from_nulls("fact_price", f_nulls, ["observation_id"])
    checks.append(Q.check("fact_price", "unique:observation_id", Q.unique_violations(m.fact_price, "observation_id")))
    checks += Q.checks_from_nulls("fact_price", f_nulls, ["sale_price", "location_id"])
    checks.append(
        Q.check("fact_price", "relationship:tax_id", Q.relationship_violations(m.fact_price, "tax_id", m.dim_station, "tax_id"))
    )
    checks.append(
        Q.check(
            "fact_price", "relationship:product", Q.relationship_violations(m.fact_price, "product", m.dim_product, "product")
        )
    )
    checks.append(
        Q.check(
            "fact_price",
            "relationship:location_id",
            Q.relationship_violations(m.fact_price, "location_id", m.dim_location, "location_id"),
        )
    )
    checks.append(Q.check("fact_price", "price_range", Q.price_range_violations(m.fact_price)))
    s_nulls = Q.null_counts(m.weekly_summary, ["median_price", "n_observations"])
    checks += Q.checks_from_nulls("weekly_summary", s_nulls, ["median_price", "n_observations"])
    checks.append(
        Q.check(
            "weekly_summary",
            "combination:week,state,product",
            Q.combination_violations(m.weekly_summary, ["week", "state", "product"]),
        )
    )
    checks.append(Q.check("staged", "exclusion_rate", Q.exclusion_rate(m.staged, m.validated, exclusion_limit), Q.WARN))
    return Q.report(checks)


def publish(marts: dict[str, DataFrame], target: str) -> None:
    """Replace all marts in the store at `target` at once; a publication that
    stops halfway leaves the earlier ones."""
    spark = next(iter(marts.values())).sparkSession
    VersionedTables(spark, target).commit(*[Change(name, df) for name, df in marts.items()])


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A mart as last published to `target`, None before the first time."""
    return VersionedTables(spark, target).read(name)


def build_and_check_marts(spark: SparkSession, bronze: DataFrame, states: DataFrame, target: str) -> BuildResult:
    """Build every model, run the checks, and publish the marts to `target`
    only when no error-level check fails; earlier marts stay otherwise.
    The staged and validated layers are exposed as temporary views."""
    models = build_models(bronze, states)
    models.staged.createOrReplaceTempView("staged")
    models.validated.createOrReplaceTempView("validated")
    rows = quality_report(models).collect()
    report = spark.createDataFrame(rows, Q.REPORT_SCHEMA)
    blocked = Q.blocking(rows)
    if blocked:
        log.error("publication blocked by %s", ", ".join(f"{r['model']}:{r['check']}" for r in blocked))
    else:
        publish(models.marts(), target)
    for r in rows:
        if r["status"] == Q.WARN:
            log.warning("check %s:%s warns with %d failures", r["model"], r["check"], r["failures"])
    return BuildResult(report=report, published=not blocked, models=models)
