"""Pretraining corpus for the order-aware trajectory model.

One row per patient and example kind: the masked sequence with its targets,
and four permuted copies (random and conditional code swaps, random and
conditional visit swaps) labelled by whether the order changed and by the
order-rule penalty of the permuted timeline: the summed weight of every
``requires`` rule whose procedure token comes before all tokens of a
satisfying diagnosis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators import rules, trajectories
from clinlake.session import materialize

EXAMPLE_DDL = ("patient_id string, kind string, tokens array<int>, visits array<int>, "
               "targets array<int>, order_label int, rule_penalty double")


def order_penalty(examples: DataFrame, vocab: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Summed weight of order rules broken by each (patient_id, kind) token sequence."""
    requires = rules.order_rules(edges)
    under = rules.satisfying_codes(requires, closure)
    codes = vocab.select(F.col("token_id").alias("token"), "code")
    firsts = examples.select("patient_id", "kind", F.posexplode("tokens").alias("pos", "token")) \
        .filter(F.col("pos") >= 1).join(codes, "token") \
        .groupBy("patient_id", "kind", "code").agg(F.min("pos").alias("first"))
    proc = firsts.join(requires, firsts["code"] == requires["procedure"]) \
        .select("patient_id", "kind", "procedure", "category", "weight", F.col("first").alias("p_first"))
    diag = firsts.join(under, "code").groupBy("patient_id", "kind", "category").agg(F.min("first").alias("d_first"))
    broken = proc.join(diag, ["patient_id", "kind", "category"]).filter(F.col("p_first") < F.col("d_first"))
    return broken.groupBy("patient_id", "kind").agg(F.sum("weight").alias("rule_penalty"))


def order_pretraining_examples(sequences: DataFrame, vocab: DataFrame, edges: DataFrame, seed: str,
                               mask_rate: float = 0.15) -> DataFrame:
    """Masked and permuted training examples for every patient sequence."""
    closure = rules.taxonomy_closure(edges)
    stats = materialize(trajectories.pair_order_stats(sequences), "pair-stats")
    masked = trajectories.mlm_masking(sequences, mask_rate, seed).join(sequences.select("patient_id", "visits"), "patient_id") \
        .select("patient_id", F.lit("masked").alias("kind"), F.col("masked_tokens").alias("tokens"), "visits",
                "targets", F.lit(0).alias("order_label"))
    permuted = [
        ("random_codes", trajectories.swap_random_codes(sequences, seed)),
        ("conditional_codes", trajectories.swap_conditional_codes(sequences, stats)),
        ("random_visits", trajectories.swap_random_visits(sequences, seed)),
        ("conditional_visits", trajectories.swap_conditional_visits(sequences, stats)),
    ]
    # Each variant is written out before the union: the swap expressions are
    # large, and one plan holding all of them would be optimised and evaluated
    # as a whole for every branch that reads it.
    parts = [materialize(masked, "pretraining")]
    for kind, df in permuted:
        parts.append(materialize(df.select(
            "patient_id", F.lit(kind).alias("kind"), "tokens", "visits",
            F.lit(None).cast("array<int>").alias("targets"), F.col("label").alias("order_label")), "pretraining"))
    examples = parts[0]
    for part in parts[1:]:
        examples = examples.unionByName(part)
    scored_input = examples.filter(F.col("kind") != "masked").select("patient_id", "kind", "tokens")
    penalty = order_penalty(scored_input, vocab, edges, closure)
    return examples.join(penalty, ["patient_id", "kind"], "left").select(
        "patient_id", "kind", "tokens", "visits", "targets", "order_label",
        F.when(F.col("kind") == "masked", F.lit(None).cast("double"))
        .otherwise(F.coalesce("rule_penalty", F.lit(0.0))).alias("rule_penalty"))
