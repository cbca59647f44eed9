"""Code hierarchy and clinical-rule checks over patient timelines.

The knowledge table holds ``is_a`` edges (child code to parent code),
``requires`` rules (a procedure needs an earlier diagnosis under a category)
and ``interacts_with`` rules (two drugs that should not be combined), each
rule with a penalty weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import materialize

def taxonomy_closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (code, ancestor, depth) pairs of the ``is_a`` hierarchy, depth = fewest edges.

    Breadth-first: each round extends the newest pairs by one edge and keeps
    only pairs not seen before, so loops in the hierarchy end the search
    instead of repeating it, and a code is never its own ancestor.  The search
    ends when a round finds no new pair, which always happens because pairs
    are finite; ``max_depth`` optionally stops earlier.  Each round's new
    pairs are written out, keeping plans short.
    """
    isa = edges.filter(F.col("relation") == "is_a").select(
        F.col("src_code").alias("child"), F.col("dst_code").alias("parent")).distinct()
    step = isa
    frontier = materialize(isa.filter(F.col("child") != F.col("parent"))
                           .select(F.col("child").alias("code"), F.col("parent").alias("ancestor"),
                                   F.lit(1).alias("depth")), "closure")
    levels = [frontier]
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        found = levels[0]
        for part in levels[1:]:
            found = found.unionByName(part)
        nxt = frontier.join(step, frontier["ancestor"] == step["child"]).select(
            frontier["code"], step["parent"].alias("ancestor"), F.lit(depth).alias("depth")) \
            .filter(F.col("code") != F.col("ancestor")).distinct() \
            .join(found.select("code", "ancestor"), ["code", "ancestor"], "left_anti")
        nxt = materialize(nxt, "closure")
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


def order_rules(edges: DataFrame) -> DataFrame:
    """Distinct ``requires`` rules: procedure, category and the largest weight."""
    return edges.filter(F.col("relation") == "requires").groupBy(
        F.col("src_code").alias("procedure"), F.col("dst_code").alias("category")).agg(F.max("weight").alias("weight"))


def satisfying_codes(requires: DataFrame, closure: DataFrame) -> DataFrame:
    """(code, category): diagnosis codes that satisfy each required category.

    A code satisfies a category when it is the category or has it among its
    ancestors.  Bounded by the hierarchy's size, not by patient data.
    """
    categories = requires.select("category").distinct()
    below = closure.select("code", F.col("ancestor").alias("category"))
    itself = categories.select(F.col("category").alias("code"), "category")
    return below.join(categories, "category").unionByName(itself).distinct()


def rule_violations(events: DataFrame, edges: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Patients whose timelines break an order or interaction rule, with the rule's weight.

    Order rule: the procedure's earliest time precedes the earliest
    satisfying diagnosis (the category itself or any code under it).
    Interaction rule: the patient has medications with both drug codes.
    """
    closure = taxonomy_closure(edges) if closure is None else closure
    timed = events.filter(F.col("ts").isNotNull())
    requires = order_rules(edges)

    first_proc = timed.filter(F.col("kind") == "procedure").groupBy("patient_id", F.col("code").alias("procedure")) \
        .agg(F.min("ts").alias("proc_ts"))
    diag_first = timed.filter(F.col("kind") == "diagnosis").groupBy("patient_id", "code").agg(F.min("ts").alias("ts"))
    under = satisfying_codes(requires, closure)
    diag_cat = diag_first.join(under, "code").groupBy("patient_id", "category") \
        .agg(F.min("ts").alias("diag_ts"))
    order_hits = first_proc.join(requires, "procedure").join(diag_cat, ["patient_id", "category"]) \
        .filter(F.col("proc_ts") < F.col("diag_ts")) \
        .select("patient_id", F.lit("order").alias("rule_kind"), F.col("procedure").alias("first_code"),
                F.col("category").alias("second_code"), F.col("weight").cast("double").alias("weight"))

    inter = edges.filter(F.col("relation") == "interacts_with").select(
        F.least("src_code", "dst_code").alias("d1"), F.greatest("src_code", "dst_code").alias("d2"), "weight") \
        .filter(F.col("d1") != F.col("d2")).groupBy("d1", "d2").agg(F.max("weight").alias("weight"))
    meds = timed.filter(F.col("kind") == "medication").select("patient_id", F.col("code").alias("drug")).distinct()
    m1 = meds.withColumnRenamed("drug", "d1")
    m2 = meds.withColumnRenamed("drug", "d2")
    inter_hits = m1.join(inter, "d1").join(m2, ["patient_id", "d2"]).select(
        "patient_id", F.lit("interaction").alias("rule_kind"), F.col("d1").alias("first_code"),
        F.col("d2").alias("second_code"), F.col("weight").cast("double").alias("weight"))
    return order_hits.unionByName(inter_hits)


# Reference SQL (DuckDB dialect) over ``knowledge_edges``; depth-capped walk, then the shortest.
TAXONOMY_CLOSURE_BLOCK = """
isa AS (SELECT DISTINCT src_code AS child, dst_code AS parent FROM knowledge_edges WHERE relation = 'is_a'),
walk(code, ancestor, depth) AS (
  SELECT child, parent, 1 FROM isa WHERE child <> parent
  UNION
  SELECT w.code, isa.parent, w.depth + 1 FROM walk w JOIN isa ON isa.child = w.ancestor
  WHERE w.depth < 64
),
closure AS (SELECT code, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE code <> ancestor GROUP BY code, ancestor)"""

TAXONOMY_CLOSURE_SQL = "WITH RECURSIVE " + TAXONOMY_CLOSURE_BLOCK.strip() + " SELECT * FROM closure"

# Reference SQL over ``coded_events`` and ``knowledge_edges`` (with the closure block).
RULE_VIOLATIONS_BLOCK = """
timed AS (SELECT * FROM coded_events WHERE ts IS NOT NULL),
req AS (SELECT src_code AS procedure, dst_code AS category, max(weight) AS weight
        FROM knowledge_edges WHERE relation = 'requires' GROUP BY ALL),
sat AS (SELECT code, ancestor AS category FROM closure WHERE ancestor IN (SELECT category FROM req)
        UNION SELECT category, category FROM req),
proc_first AS (SELECT patient_id, code AS procedure, min(ts) AS p_ts FROM timed WHERE kind = 'procedure' GROUP BY ALL),
diag_first AS (SELECT t.patient_id, s.category, min(t.ts) AS d_ts FROM timed t JOIN sat s ON s.code = t.code
               WHERE t.kind = 'diagnosis' GROUP BY ALL),
order_hits AS (
  SELECT p.patient_id, 'order' AS rule_kind, p.procedure AS first_code, r.category AS second_code, r.weight
  FROM proc_first p JOIN req r USING (procedure) JOIN diag_first d ON d.patient_id = p.patient_id AND d.category = r.category
  WHERE p.p_ts < d.d_ts
),
inter AS (SELECT least(src_code, dst_code) AS d1, greatest(src_code, dst_code) AS d2, max(weight) AS weight
          FROM knowledge_edges WHERE relation = 'interacts_with' AND src_code <> dst_code GROUP BY ALL),
meds AS (SELECT DISTINCT patient_id, code FROM timed WHERE kind = 'medication'),
inter_hits AS (
  SELECT a.patient_id, 'interaction' AS rule_kind, i.d1 AS first_code, i.d2 AS second_code, i.weight
  FROM inter i JOIN meds a ON a.code = i.d1 JOIN meds b ON b.patient_id = a.patient_id AND b.code = i.d2
)"""
