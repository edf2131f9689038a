"""Which names denote the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.text import normalize_code, not_blank, trim_ws
from atlaspark.operators.components import component_roots
from atlaspark.session import run_folder
from atlaspark.sources.series import current_rows
from atlaspark.sources.tables import load


def accepted_matches(decisions: DataFrame) -> DataFrame:
    """(name, candidate) pairs whose latest decision accepts them."""
    latest = decisions.groupBy("name", "candidate").agg(F.max_by("decision", F.struct("decided_at", "decision_id")).alias("decision"))
    return latest.where("decision = 'accept'").select("name", "candidate")


def name_groups(names: DataFrame, matches: DataFrame, folder: str) -> DataFrame:
    """Group names (``name``, ``code``; a row per code, null for none) over
    links of any kind and number: equal spelling but for case and outer spaces,
    a shared code, or a pair in ``matches`` (name, candidate).

    Names that share a spelling or a code are each linked to the smallest of
    them only, so a code with very many names costs one link a name."""
    known = names.select("name").distinct()

    def to_smallest(rows: DataFrame) -> DataFrame:
        hubs = rows.groupBy("key").agg(F.min("name").alias("b"))
        return rows.join(hubs, "key").select(F.col("name").alias("a"), "b")

    spelled = to_smallest(known.select("name", F.lower(trim_ws("name")).alias("key")))
    coded = to_smallest(names.where("code IS NOT NULL").select("name", F.col("code").alias("key")).distinct())
    accepted = (
        matches.join(known, "name", "left_semi")
        .join(known.select(F.col("name").alias("candidate")), "candidate", "left_semi")
        .select(F.col("name").alias("a"), F.col("candidate").alias("b"))
    )
    roots = component_roots(spelled.unionByName(coded).unionByName(accepted), folder)
    roots = roots.select(F.col("node").alias("name"), F.col("root").alias("entity"))
    codes = names.join(roots, "name").groupBy("entity").agg(
        F.count_distinct("name").alias("names"), F.array_sort(F.collect_set("code")).alias("codes")
    )
    return roots.join(codes, "entity").select("name", "entity", "names", "codes")


def link_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity that each data or boundary name denotes (its group's smallest
    name), how many names the group has, and the codes that they carry: more
    than one code shows entities that a wrong code or match has merged."""
    data = current_rows(load(spark, base_dir, "series_files")).select(F.col("country").alias("name"), normalize_code("country_code").alias("code"))
    boundaries = load(spark, base_dir, "boundaries").select("name", normalize_code("iso_3166_1_alpha_2_codes").alias("code"))
    folder = run_folder(spark, "link_entity_names")
    data.unionByName(boundaries).where(not_blank("name")).distinct().write.parquet(f"{folder}/names")
    return name_groups(spark.read.parquet(f"{folder}/names"), accepted_matches(load(spark, base_dir, "match_decisions")), folder)
