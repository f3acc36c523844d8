"""Data-quality and discovery operators: semantic types, sentinels, fingerprints,
hotspots, health, key and foreign-key discovery, schema drift and validation.

Most of these read a *profile* DataFrame (one row per column), so their cost is that of
the profile; the value-level ones (semantic types, sentinels, containment) work on
distinct (column, value) aggregates and never on row pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions import semantic as sem
from tablesight.operators.columns import cells_long, long_stats

# Words and shapes that usually stand for "unknown" when frequent in a column.
SENTINEL_WORDS = [
    "tbd", "unknown", "missing", "pending", "void", "noinfo", "no_info", "none", "blank",
    "empty", "redacted", "anonymous",
]
SENTINEL_SHAPE = r"^(9{2,}|0{2,}|-{2,}|\.{2,}|\?+|[xX]+|_+)$"


def semantic_types(freq: DataFrame, columns: list[str]) -> DataFrame:
    """Semantic type per column judged on all of its non-null cells.

    ``freq`` holds (column_name, value, count) rows, one per distinct value; each test
    runs once per distinct value and weighs as many cells as hold it, so a
    few odd spellings do not outvote the bulk of the rows. The kind with the largest share wins.
    """
    kinds = sem.kinds_of(F.col("value"), sem.iso_codes(freq.sparkSession))
    shares = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum("count").alias("cells"),
        *[(F.sum(F.when(test, F.col("count")).otherwise(0)) / F.sum("count")).alias(kind) for kind, test in kinds.items()],
    )

    def candidate(place: int, kind: str) -> Column:
        fits = F.col("column_name").isin([c for c in columns if sem.name_allows(kind, c)]) & (F.col(kind) >= sem.MIN_SHARE)
        return F.when(fits, F.struct(F.col(kind).alias("share"), F.lit(-place).alias("order"), F.lit(kind).alias("kind")))

    best = F.when(F.col("cells") >= sem.MIN_CELLS, F.greatest(*[candidate(i, kind) for i, kind in enumerate(kinds)]))
    return shares.withColumn("best", best).select(
        "column_name", F.col("best.kind").alias("semantic_type"), F.round("best.share", 3).alias("semantic_confidence"), "n_values"
    )


def learned_null_tokens(df: DataFrame, columns: list[str], top: int = 10) -> DataFrame:
    """Sentinel-looking values holding >= 0.5 % of a column's values in >= 2 columns.

    Only sentinel-shaped cells enter the shuffle; column non-null counts come from a
    one-row aggregate.
    """
    cells = cells_long(df, columns)
    v = F.col("value")
    looks = (F.length(v).between(1, 12)) & (F.lower(v).isin(SENTINEL_WORDS) | v.rlike(SENTINEL_SHAPE))
    counts = cells.where(v.isNotNull() & looks).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    nn = long_stats(df, columns, {}, {"nn": F.count("value")})
    cand = counts.join(F.broadcast(nn.select("column_name", "nn")), "column_name").where(
        F.col("n") >= F.lit(0.005) * F.col("nn")
    )
    per_token = cand.groupBy(F.col("value").alias("token")).agg(
        F.array_sort(F.collect_list("column_name")).alias("columns"),
        F.sum("n").alias("total_count"),
    )
    return (
        per_token.where(F.size("columns") >= 2)
        .orderBy(F.col("total_count").desc(), F.col("token").asc())
        .limit(top)
    )


def content_fingerprint(df: DataFrame, group_col: str, columns: list[str]) -> DataFrame:
    """Order- and layout-free fingerprint of the multiset of rows per group.

    Each row's cells go to canonical JSON (null fields left out, so null and "" differ),
    then MD5; the four 32-bit slices of the digest are summed per group (an additive
    multiset hash) and written as hex, after a hash of the sorted column names and the
    row count.
    """
    digest = F.md5(F.to_json(F.struct(*columns)))
    slices = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    names = "\n".join(sorted(columns))
    per = df.select(group_col, *[s.alias(f"s{i}") for i, s in enumerate(slices)])
    agg = per.groupBy(group_col).agg(F.count(F.lit(1)).alias("row_count"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(4)])
    parts = [F.lpad(F.hex(F.pmod(F.col(f"s{i}"), F.lit(1 << 32))), 8, "0") for i in range(4)]
    return agg.select(
        group_col,
        "row_count",
        F.lower(F.concat_ws("-", F.substring(F.md5(F.lit(names)), 1, 16), F.col("row_count").cast("string"), F.concat(*parts))).alias(
            "fingerprint"
        ),
    )


def hotspots(profile: DataFrame, top: int = 10) -> DataFrame:
    """Risk score per column from null rate, suspicious cardinality and numeric spread.

    ``profile`` has one row per column (position, logical_type, row_count, null_pct,
    cardinality, min/max/mean_value); the window runs over that small table only.
    """
    rows = F.when(F.col("row_count") > 0, F.col("row_count")).otherwise(F.lit(1))
    ratio = F.col("cardinality") / rows
    t = F.col("logical_type")
    card = (
        F.when(t.isin("string", "integer") & (F.col("cardinality") <= 1), F.lit(0.8))
        .when((t == "string") & (ratio > 0.95), F.lit(0.5))
        .otherwise(F.least(ratio, F.lit(1.0)) * 0.2)
    )
    spread = F.when(
        t.isin("integer", "float")
        & F.col("min_value").isNotNull()
        & F.col("max_value").isNotNull()
        & F.col("mean_value").isNotNull()
        & (F.col("mean_value") != 0),
        F.least(F.abs(F.col("max_value") - F.col("min_value")) / F.abs(F.col("mean_value")) / 5.0, F.lit(1.0)),
    ).otherwise(F.lit(0.0))
    score = F.round(0.4 * F.col("null_pct") / 100.0 + 0.3 * card + 0.3 * spread, 3)
    scored = profile.withColumn("hotspot_score", score)
    w = Window.orderBy(F.col("hotspot_score").desc(), F.col("position").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            F.col("rank").cast("int").alias("rank"),
            "column_name",
            "hotspot_score",
            F.when(F.col("hotspot_score") >= 0.6, "high").when(F.col("hotspot_score") >= 0.3, "medium").otherwise("low").alias(
                "assessment"
            ),
            "null_pct",
        )
    )


def grade(score: Column) -> Column:
    return (
        F.when(score >= 0.9, "A").when(score >= 0.8, "B").when(score >= 0.7, "C").when(score >= 0.6, "D").otherwise("F")
    )


def dataset_health(profile: DataFrame, types: DataFrame | None, semantic: DataFrame, drift_free: DataFrame) -> DataFrame:
    """Weighted health score with a letter grade.

    ``profile`` (profile rows; with ``type_confidence`` already when ``types`` is None),
    ``types`` (column_name, type_confidence), ``semantic`` (column_name, semantic_type)
    and ``drift_free`` (one row, drift_free).
    """
    p = profile.drop("semantic_type")
    if types is not None:
        p = p.drop("type_confidence").join(types.select("column_name", "type_confidence"), "column_name")
    p = p.join(semantic.select("column_name", "semantic_type"), "column_name", "left")
    typed = F.col("logical_type").isin("integer", "float", "string")
    agg = p.agg(
        F.avg((100.0 - F.col("null_pct")) / 100.0).alias("null_avg"),
        F.avg("type_confidence").alias("type_confidence_avg"),
        (1.0 - F.count_if(F.col("cardinality") == 1) / F.count(F.lit(1))).alias("constant_columns"),
        F.when(F.max(F.col("pk_candidate").cast("int")) == 1, 1.0).otherwise(0.5).alias("primary_key"),
        F.when(
            F.count_if(typed) > 0, F.count_if(typed & F.col("semantic_type").isNotNull()) / F.count_if(typed)
        ).otherwise(1.0).alias("semantic_typing"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("null_pct") >= 50, F.struct("position", "column_name")))),
            lambda s: s["column_name"],
        ).alias("high_null_columns"),
    ).crossJoin(drift_free)
    score = (
        0.3 * F.col("null_avg")
        + 0.3 * F.col("type_confidence_avg")
        + 0.1 * F.col("constant_columns")
        + 0.1 * F.col("primary_key")
        + 0.1 * F.col("semantic_typing")
        + 0.1 * F.col("drift_free")
    )
    comps = ["null_avg", "type_confidence_avg", "constant_columns", "primary_key", "semantic_typing", "drift_free"]
    return agg.select(
        *[F.round(F.col(c).cast("double"), 3).alias(c) for c in comps],
        F.round(score, 3).alias("score"),
        grade(F.round(score, 3)).alias("grade"),
        "high_null_columns",
    )


def name_set(columns: Column) -> Column:
    """Distinct column names of a snapshot's schema digest."""
    return F.array_distinct(F.transform(columns, lambda x: x["name"]))


def first_occurrence_map(columns: Column, field: str) -> Column:
    """name -> field of the first occurrence of each name in a schema digest."""
    names = F.transform(columns, lambda x: x["name"])
    firsts = F.filter(columns, lambda x, i: F.array_position(names, x["name"]) == i + 1)
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["name"], x[field])))


def digest_diff(a: Column, b: Column) -> dict[str, Column]:
    """Added / removed / retyped / null-shifted names between two schema digests."""
    na, nb = name_set(a), name_set(b)
    ta, tb = first_occurrence_map(a, "type"), first_occurrence_map(b, "type")
    pa, pb = first_occurrence_map(a, "null_pct"), first_occurrence_map(b, "null_pct")
    both = F.array_intersect(na, nb)
    return {
        "added": F.array_sort(F.array_except(nb, na)),
        "removed": F.array_sort(F.array_except(na, nb)),
        "retyped": F.array_sort(
            F.filter(both, lambda k: ~F.try_element_at(ta, k).eqNullSafe(F.try_element_at(tb, k)))
        ),
        "null_shift": F.array_sort(
            F.filter(
                both,
                lambda k: F.abs(
                    F.coalesce(F.try_element_at(pb, k), F.lit(0.0)) - F.coalesce(F.try_element_at(pa, k), F.lit(0.0))
                )
                >= 1.0,
            )
        ),
    }


def verdict(total: Column, removed: Column, retyped: Column) -> Column:
    return F.when(total == 0, "identical").when((F.size(removed) > 0) | (F.size(retyped) > 0), "breaking").otherwise(
        "additive"
    )
