"""Organisation records: nested roles, relations and successors flattened to edges.

An organisation record holds three lists: ``roles`` (id, primary_role),
``rels`` (status, rel_type, target) and ``succs`` (type, target).  The
helpers below turn them into edge tables that the geography operators join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Role id of the regional health bodies (integrated care boards).
REGION_ROLE = "RO261"


def active_parents(orgs: DataFrame) -> DataFrame:
    """(org_code, target, rel_type) of every relation with status 'Active'."""
    return (orgs.select("org_code", F.explode("rels").alias("r"))
            .filter(F.col("r.status") == "Active")
            .select("org_code", F.col("r.target").alias("target"), F.col("r.rel_type").alias("rel_type")))


def successors(orgs: DataFrame) -> DataFrame:
    """(org_code, successor) of every succs element of type 'Successor'."""
    return (orgs.select("org_code", F.explode("succs").alias("s"))
            .filter((F.col("s.type") == "Successor") & F.col("s.target").isNotNull())
            .select("org_code", F.col("s.target").alias("successor"))
            .distinct())


def primary_roles(orgs: DataFrame) -> DataFrame:
    """(org_code, role) of every role flagged primary."""
    return (orgs.select("org_code", F.explode("roles").alias("r"))
            .filter(F.col("r.primary_role"))
            .select("org_code", F.col("r.id").alias("role")))


def regional_bodies(orgs: DataFrame) -> DataFrame:
    """Codes of organisations whose primary role is the regional-body role."""
    return (primary_roles(orgs).filter(F.col("role") == REGION_ROLE)
            .select(F.col("org_code").alias("region_code")).distinct())


def record_edges(orgs: DataFrame) -> DataFrame:
    """All edges of the records: kind 'parent', 'successor' or 'role'.

    Columns org_code, kind, target, detail; identical elements give one row.
    """
    parents = active_parents(orgs).select("org_code", F.lit("parent").alias("kind"), "target",
                                          F.col("rel_type").alias("detail"))
    succ = (orgs.select("org_code", F.explode("succs").alias("s"))
            .filter(F.col("s.type") == "Successor")
            .select("org_code", F.lit("successor").alias("kind"), F.col("s.target").alias("target"),
                    F.lit(None).cast("string").alias("detail")))
    roles = primary_roles(orgs).select("org_code", F.lit("role").alias("kind"), F.col("role").alias("target"),
                                       F.lit(None).cast("string").alias("detail"))
    return parents.unionByName(succ).unionByName(roles).distinct()


def part_of(orgs: DataFrame) -> DataFrame:
    """(code, parent) from Active 'IS PART OF' relations (sub-area -> regional body)."""
    return (active_parents(orgs).filter(F.col("rel_type") == "IS PART OF")
            .select(F.col("org_code").alias("code"), F.col("target").alias("parent")))


def higher_region(orgs: DataFrame) -> DataFrame:
    """(org, nhs_region): the smallest Active relation target starting with 'Y'."""
    return (active_parents(orgs).filter(F.col("target").startswith("Y"))
            .groupBy(F.col("org_code").alias("org")).agg(F.min("target").alias("nhs_region")))


def resolve_to_region(orgs: DataFrame) -> DataFrame:
    """Current regional body of every organisation code.

    Candidates are the code's successors (all of them) or the code itself when
    it has none; a candidate resolves to itself when it is a regional body,
    else to the regional bodies among its Active relation targets.  Codes
    without any resolution give one row with a null ``region_code``.
    """
    regions = regional_bodies(orgs)
    succ = successors(orgs)
    codes = orgs.select("org_code").distinct()
    candidates = (codes.join(succ, "org_code", "left")
                  .select("org_code", F.coalesce("successor", "org_code").alias("candidate")))
    direct = (candidates.join(regions, candidates.candidate == regions.region_code, "inner")
              .select("org_code", "region_code"))
    via_parent = (candidates.join(regions, candidates.candidate == regions.region_code, "left_anti")
                  .join(active_parents(orgs).select(F.col("org_code").alias("candidate"), "target"), "candidate")
                  .join(regions, F.col("target") == F.col("region_code"))
                  .select("org_code", "region_code"))
    resolved = direct.unionByName(via_parent).distinct()
    unresolved = (codes.join(resolved, "org_code", "left_anti")
                  .select("org_code", F.lit(None).cast("string").alias("region_code")))
    return resolved.unionByName(unresolved)
