"""Patient trajectories for order-aware sequence models.

Coded events become per-patient token sequences (at most 512 positions, the
first a summary token), which are then masked for masked-code prediction or
permuted for order-change detection.  Every random choice is a keyed hash of
(seed, patient, position), so reruns agree on any partitioning.  Work on single
positions runs as SQL higher-order functions inside the JVM, work on pairs of
positions in NumPy (:mod:`clinlake.functions.pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.functions import pairs
from clinlake.operators.ranking import global_row_number

PAD_TOKEN, SUMMARY_TOKEN, MASK_TOKEN = 0, 1, 2
WEIGHT_DECIMALS = 9
FIRST_CODE_TOKEN = 3
MAX_LEN = 512
SEQUENCE_COLUMNS = ("patient_id", "tokens", "visits", "positions", "n_tokens")


def code_vocabulary(events: DataFrame) -> DataFrame:
    """Dense token id per (system, code): 3, 4, ... by frequency, then system, then code.

    Ids 0, 1 and 2 are padding, summary and mask.  Counts are combined
    map-side and the ranking is a distributed global sort, so neither step
    depends on one task.
    """
    counts = events.groupBy("system", "code").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col("system").asc_nulls_first(), F.col("code").asc_nulls_first()]
    ranked = global_row_number(counts, order, "_rank", start=FIRST_CODE_TOKEN)
    return ranked.select("system", "code", F.col("_rank").cast("int").alias("token_id"), "n")


def patient_sequences(events: DataFrame, vocab: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Chronological token, visit and position arrays per patient.

    Events are ordered by (ts, event_id) and only the first ``max_len - 1``
    kept: the ``row_number() <= k`` filter lets Spark keep at most k rows per
    patient on the map side, so a patient with a huge history never ships it
    whole.  A visit is an encounter, or the event itself when it has none;
    visits are numbered by their first kept event.
    """
    timed = events.filter(F.col("ts").isNotNull() & F.col("patient_id").isNotNull())
    known = vocab.select(F.col("system").alias("_system"), F.col("code").alias("_code"), "token_id")
    tokens = timed.join(known, F.col("system").eqNullSafe(F.col("_system")) & F.col("code").eqNullSafe(F.col("_code")))
    w = Window.partitionBy("patient_id").orderBy("ts", "event_id")
    kept = tokens.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= max_len - 1)
    visit_key = F.when(F.col("encounter_id").isNotNull(), F.concat(F.lit("e:"), F.col("encounter_id"))) \
        .otherwise(F.concat(F.lit("v:"), F.col("kind"), F.lit(":"), F.col("event_id")))
    kept = kept.withColumn("visit_key", visit_key)
    first_pos = F.min("pos").over(Window.partitionBy("patient_id", "visit_key"))
    kept = kept.withColumn("visit_first", first_pos)
    kept = kept.withColumn("visit", F.dense_rank().over(Window.partitionBy("patient_id").orderBy("visit_first")))
    seq = kept.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token_id", "visit"))).alias("s"))
    return seq.select(
        "patient_id",
        F.concat(F.array(F.lit(SUMMARY_TOKEN)), F.transform("s", lambda e: e["token_id"])).alias("tokens"),
        F.concat(F.array(F.lit(0)), F.transform("s", lambda e: e["visit"].cast("int"))).alias("visits"),
        F.sequence(F.lit(0), F.size("s")).alias("positions"),
        (F.size("s") + 1).cast("int").alias("n_tokens"),
    )


def _uniform_sql(seed: str, purpose: str, *parts: str) -> str:
    """SQL text of a keyed uniform in (0, 1) over SQL expressions ``parts``."""
    args = ", ".join([f"'{seed}'", f"'{purpose}'", *[f"CAST({p} AS STRING)" for p in parts]])
    return (f"((CAST(conv(substring(md5(concat_ws('\\u001f', {args})), 1, 13), 16, 10) AS BIGINT) + 0.5) "
            f"/ 4503599627370496.0)")


def _check_seed(seed: str) -> str:
    seed = str(seed)
    if "'" in seed or "\\" in seed:
        raise ValueError("seed must not contain quotes or backslashes")
    return seed


def mlm_masking(sequences: DataFrame, rate: float = 0.15, seed: str = "mask") -> DataFrame:
    """Mask each position >= 1 with probability ``rate``; keep originals as targets."""
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie in [0, 1]")
    seed = _check_seed(seed)
    u = _uniform_sql(seed, "mlm", "patient_id", "i")
    masked = F.expr(f"transform(tokens, (t, i) -> IF(i >= 1 AND {u} < {rate}, {MASK_TOKEN}, t))")
    targets = F.expr(f"transform(tokens, (t, i) -> IF(i >= 1 AND {u} < {rate}, t, {PAD_TOKEN}))")
    return sequences.select("patient_id", masked.alias("masked_tokens"), targets.alias("targets"))


def _swap(tokens: str, i: str, j: str) -> str:
    return f"transform({tokens}, (t, k) -> CASE WHEN k = {i} THEN {tokens}[{j}] WHEN k = {j} THEN {tokens}[{i}] ELSE t END)"


def swap_random_codes(sequences: DataFrame, seed: str = "swap") -> DataFrame:
    """Swap one uniformly chosen eligible code pair (different visits and tokens).

    Position ``i`` is drawn with weight equal to its number of eligible
    partners ``j > i``, then ``j`` uniformly among them, which makes every
    eligible pair equally likely.
    """
    seed = _check_seed(seed)
    u1 = F.expr(_uniform_sql(seed, "code_i", "patient_id"))
    u2 = F.expr(_uniform_sql(seed, "code_j", "patient_id"))
    draw = F.pandas_udf(pairs.drawn_pairs, "i int, j int")
    return _exchange_codes(sequences.withColumn("best", draw("tokens", "visits", u1, u2)))


def _exchange_codes(df: DataFrame) -> DataFrame:
    """Exchange the tokens at ``best.i`` and ``best.j``, where there are such positions."""
    found = F.col("best.i").isNotNull()
    swapped = F.expr(f"IF(best.i IS NULL, tokens, {_swap('tokens', 'best.i', 'best.j')})")
    return df.select("patient_id", swapped.alias("tokens"), "visits", F.when(found, 1).otherwise(0).alias("label"))


def pair_order_stats(sequences: DataFrame) -> DataFrame:
    """``a < b`` token pairs with ``one_sided`` order strength across patients.

    ``c(a, b)`` counts patients whose first ``a`` precedes their first ``b``.
    Tasks count the pairs of their own sequences before the shuffle.
    """
    counts = sequences.select("tokens").mapInPandas(pairs.order_counts, pairs.ORDER_DDL)
    stats = counts.groupBy("a", "b").agg(F.sum("c_ab").alias("c_ab"), F.sum("c_ba").alias("c_ba"))
    return stats.select("a", "b", (F.abs(F.col("c_ab") - F.col("c_ba")) / (F.col("c_ab") + F.col("c_ba")))
                        .cast("double").alias("one_sided"))


def _scored(sequences: DataFrame, stats: DataFrame, make, ddl: str) -> DataFrame:
    """The token pairs that ``make`` finds in each sequence, with their order strength."""
    found = sequences.select("patient_id", "tokens", "visits").mapInPandas(make, ddl)
    return found.join(stats, ["a", "b"], "left").withColumn("score", F.coalesce("one_sided", F.lit(0.0)))


def swap_conditional_codes(sequences: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Swap the eligible code pair with the most one-sided corpus order (ties: smallest i, j)."""
    stats = pair_order_stats(sequences) if stats is None else stats
    best = _scored(sequences, stats, pairs.code_pairs, pairs.CODE_DDL).groupBy("patient_id").agg(
        F.max_by(F.struct("i", "j"), F.struct("score", -F.col("i"), -F.col("j"))).alias("best"))
    return _exchange_codes(sequences.join(best, "patient_id", "left"))


def _exchange_visits(df: DataFrame, v1: str, v2: str) -> DataFrame:
    """Regroup tokens by visit order with visits ``v1`` and ``v2`` exchanged."""
    order = f"transform(sequence(1, _nv), v -> CASE WHEN v = {v1} THEN {v2} WHEN v = {v2} THEN {v1} ELSE v END)"
    body = f"flatten(transform({order}, v -> filter(slice(arrays_zip(tokens, visits), 2, size(tokens)), e -> e.visits = v)))"
    out = df.withColumn("_body", F.expr(f"IF(_nv >= 2, {body}, NULL)"))
    new_tokens = F.expr(f"IF(_nv >= 2, concat(array({SUMMARY_TOKEN}), transform(_body, e -> e.tokens)), tokens)")
    new_visits = F.expr("IF(_nv >= 2, concat(array(0), transform(_body, e -> e.visits)), visits)")
    out = out.withColumn("_new_tokens", new_tokens).withColumn("_new_visits", new_visits)
    return out.select("patient_id", F.col("_new_tokens").alias("tokens"), F.col("_new_visits").alias("visits"),
                      F.when(F.col("_new_tokens") != F.col("tokens"), 1).otherwise(0).alias("label"))


def swap_random_visits(sequences: DataFrame, seed: str = "swap") -> DataFrame:
    """Exchange two uniformly chosen distinct visits as whole blocks."""
    seed = _check_seed(seed)
    df = sequences.withColumn("_nv", F.expr("aggregate(visits, 0, (a, v) -> greatest(a, v))"))
    u1 = _uniform_sql(seed, "visit_1", "patient_id")
    u2 = _uniform_sql(seed, "visit_2", "patient_id")
    df = df.withColumn("_v1", F.expr(f"CAST(floor({u1} * _nv) AS INT) + 1"))
    df = df.withColumn("_k", F.expr(f"CAST(floor({u2} * (_nv - 1)) AS INT) + 1"))
    df = df.withColumn("_v2", F.expr("IF(_k < _v1, _k, _k + 1)"))
    return _exchange_visits(df, "_v1", "_v2")


def swap_conditional_visits(sequences: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Exchange the visit pair with the largest summed one-sided order strength.

    Ties (including all-zero weights) go to the smallest first visit, then the
    smallest second visit; weights are compared at 9 decimals.
    """
    stats = pair_order_stats(sequences) if stats is None else stats
    scored = _scored(sequences, stats, pairs.visit_pairs, pairs.VISIT_DDL)
    # Weights are rounded to 9 decimals: sums of the same scores taken in a
    # different order differ in the last bits, which must not break true ties.
    weights = scored.groupBy("patient_id", "u", "v") \
        .agg(F.round(F.sum(F.col("n") * F.col("score")), WEIGHT_DECIMALS).alias("w"))
    best = weights.groupBy("patient_id").agg(
        F.max_by(F.struct("u", "v", "w"), F.struct("w", -F.col("u"), -F.col("v"))).alias("best"))
    df = sequences.withColumn("_nv", F.expr("aggregate(visits, 0, (a, v) -> greatest(a, v))")) \
        .join(best, "patient_id", "left")
    df = df.withColumn("_v1", F.expr("IF(best IS NOT NULL AND best.w > 0, best.u, 1)")) \
        .withColumn("_v2", F.expr("IF(best IS NOT NULL AND best.w > 0, best.v, 2)"))
    return _exchange_visits(df, "_v1", "_v2")



# Reference SQL (DuckDB dialect) over ``coded_events``.
CODE_VOCABULARY_SELECT = """
SELECT system, code, CAST(row_number() OVER (ORDER BY n DESC, system ASC NULLS FIRST, code ASC NULLS FIRST) + 2 AS INTEGER) AS token_id, n
FROM (SELECT system, code, count(*) AS n FROM coded_events GROUP BY system, code)"""


# Reference SQL over ``coded_events`` (with a ``vocab`` block from CODE_VOCABULARY_SELECT);
# defines ``seqs``, the patient sequences.
PATIENT_SEQUENCES_BLOCK = """
kept AS (
  SELECT e.*, v.token_id, row_number() OVER (PARTITION BY e.patient_id ORDER BY e.ts, e.event_id) AS pos
  FROM coded_events e JOIN vocab v ON v.system IS NOT DISTINCT FROM e.system AND v.code IS NOT DISTINCT FROM e.code
  WHERE e.ts IS NOT NULL AND e.patient_id IS NOT NULL
  QUALIFY pos <= 511
),
vis AS (
  SELECT *, min(pos) OVER (PARTITION BY patient_id, CASE WHEN encounter_id IS NOT NULL THEN 'e:' || encounter_id
                                                        ELSE 'v:' || kind || ':' || event_id END) AS vfirst
  FROM kept
),
num AS (SELECT *, dense_rank() OVER (PARTITION BY patient_id ORDER BY vfirst) AS visit FROM vis),
seqs AS (
  SELECT patient_id, list_concat([1], list(CAST(token_id AS INTEGER) ORDER BY pos)) AS tokens,
         list_concat([0], list(CAST(visit AS INTEGER) ORDER BY pos)) AS visits,
         range(0, count(*) + 1) AS positions, CAST(count(*) + 1 AS INTEGER) AS n_tokens
  FROM num GROUP BY patient_id
)"""

# Reference SQL over ``seqs``: corpus order statistics and eligible position pairs.
PAIR_SCORES_BLOCK = """
pos AS (SELECT patient_id, unnest(tokens) AS tok, unnest(visits) AS visit, generate_subscripts(tokens, 1) - 1 AS p FROM seqs),
firsts AS (SELECT patient_id, tok, min(p) AS f FROM pos WHERE p >= 1 GROUP BY ALL),
pair_counts AS (
  SELECT x.tok AS a, y.tok AS b, sum(CASE WHEN x.f < y.f THEN 1 ELSE 0 END) AS c_ab, sum(CASE WHEN x.f < y.f THEN 0 ELSE 1 END) AS c_ba
  FROM firsts x JOIN firsts y ON x.patient_id = y.patient_id AND x.tok < y.tok GROUP BY ALL
),
stats AS (SELECT a, b, abs(c_ab - c_ba) / (c_ab + c_ba) AS one_sided FROM pair_counts),
scored AS (
  SELECT x.patient_id, x.p AS i, y.p AS j, x.visit AS vi, y.visit AS vj, coalesce(s.one_sided, 0) AS score
  FROM pos x JOIN pos y ON x.patient_id = y.patient_id AND x.p >= 1 AND x.p < y.p AND x.visit <> y.visit AND x.tok <> y.tok
  LEFT JOIN stats s ON s.a = least(x.tok, y.tok) AND s.b = greatest(x.tok, y.tok)
)"""

SWAP_CONDITIONAL_CODES_SELECT = """
, best AS (SELECT patient_id, arg_max(i, (score, -i, -j)) AS bi, arg_max(j, (score, -i, -j)) AS bj FROM scored GROUP BY patient_id)
SELECT s.patient_id,
       CASE WHEN b.bi IS NULL THEN s.tokens
            ELSE list_transform(s.tokens, lambda t, k: CASE WHEN k - 1 = b.bi THEN s.tokens[b.bj + 1]
                                                         WHEN k - 1 = b.bj THEN s.tokens[b.bi + 1] ELSE t END) END AS tokens,
       s.visits, CASE WHEN b.bi IS NULL THEN 0 ELSE 1 END AS label
FROM seqs s LEFT JOIN best b USING (patient_id)"""

SWAP_CONDITIONAL_VISITS_SELECT = """
, weights AS (SELECT patient_id, least(vi, vj) AS u, greatest(vi, vj) AS v, round(sum(score), 9) AS w FROM scored GROUP BY ALL),
best AS (SELECT patient_id, arg_max(u, (w, -u, -v)) AS bu, arg_max(v, (w, -u, -v)) AS bv, max(w) AS bw FROM weights GROUP BY patient_id),
chosen AS (
  SELECT s.*, list_max(s.visits) AS nv,
         CASE WHEN b.bw > 0 THEN b.bu ELSE 1 END AS v1, CASE WHEN b.bw > 0 THEN b.bv ELSE 2 END AS v2
  FROM seqs s LEFT JOIN best b USING (patient_id)
),
moved AS (
  SELECT *, flatten(list_transform(list_transform(range(1, nv + 1), lambda x: CASE WHEN x = v1 THEN v2 WHEN x = v2 THEN v1 ELSE x END),
                                   lambda x: list_filter(range(2, len(tokens) + 1), lambda q: visits[q] = x))) AS idx
  FROM chosen
)
SELECT patient_id,
       CASE WHEN nv >= 2 THEN list_concat([1], list_transform(idx, lambda q: tokens[q])) ELSE tokens END AS new_tokens,
       CASE WHEN nv >= 2 THEN list_concat([0], list_transform(idx, lambda q: visits[q])) ELSE visits END AS new_visits,
       CASE WHEN nv >= 2 AND list_concat([1], list_transform(idx, lambda q: tokens[q])) <> tokens THEN 1 ELSE 0 END AS label
FROM moved"""


def mlm_masking_select(seed: str, rate: float = 0.15) -> str:
    """Reference SQL (DuckDB) over ``seqs`` for :func:`mlm_masking`."""
    from clinlake.functions.hashing import keyed_uniform_sql

    u = keyed_uniform_sql(seed, "mlm", "patient_id", "k - 1")
    return f"""
SELECT patient_id,
       list_transform(tokens, lambda t, k: CASE WHEN k > 1 AND {u} < {rate} THEN {MASK_TOKEN} ELSE t END) AS masked_tokens,
       list_transform(tokens, lambda t, k: CASE WHEN k > 1 AND {u} < {rate} THEN t ELSE {PAD_TOKEN} END) AS targets
FROM seqs"""


def swap_random_visits_select(seed: str) -> str:
    """Reference SQL (DuckDB) over ``seqs`` for :func:`swap_random_visits`."""
    from clinlake.functions.hashing import keyed_uniform_sql

    u1 = keyed_uniform_sql(seed, "visit_1", "patient_id")
    u2 = keyed_uniform_sql(seed, "visit_2", "patient_id")
    return f"""
SELECT patient_id,
       CASE WHEN nv >= 2 THEN list_concat([1], list_transform(idx, lambda q: tokens[q])) ELSE tokens END AS tokens,
       CASE WHEN nv >= 2 THEN list_concat([0], list_transform(idx, lambda q: visits[q])) ELSE visits END AS visits,
       CASE WHEN nv >= 2 AND list_concat([1], list_transform(idx, lambda q: tokens[q])) <> tokens THEN 1 ELSE 0 END AS label
FROM (
  SELECT *, flatten(list_transform(list_transform(range(1, nv + 1), lambda x: CASE WHEN x = v1 THEN v2 WHEN x = v2 THEN v1 ELSE x END),
                                   lambda x: list_filter(range(2, len(tokens) + 1), lambda q: visits[q] = x))) AS idx
  FROM (
    SELECT *, CASE WHEN kk < v1 THEN kk ELSE kk + 1 END AS v2
    FROM (SELECT *, CAST(floor({u1} * nv) AS INTEGER) + 1 AS v1, CAST(floor({u2} * (nv - 1)) AS INTEGER) + 1 AS kk
          FROM (SELECT *, list_max(visits) AS nv FROM seqs))))"""


def swap_random_codes_select(seed: str) -> str:
    """Reference SQL (DuckDB) over ``seqs`` for :func:`swap_random_codes` (positions 0-based)."""
    from clinlake.functions.hashing import keyed_uniform_sql

    u1 = keyed_uniform_sql(seed, "code_i", "patient_id")
    u2 = keyed_uniform_sql(seed, "code_j", "patient_id")
    partners = ("list_filter(range(1, n), lambda j: j > {i} AND visits[j + 1] <> visits[{i} + 1] "
                "AND tokens[j + 1] <> tokens[{i} + 1])")
    return f"""
SELECT patient_id,
       CASE WHEN total > 0 THEN list_transform(tokens, lambda t, k: CASE WHEN k - 1 = pi THEN tokens[pj + 1]
                                                                      WHEN k - 1 = pj THEN tokens[pi + 1] ELSE t END)
            ELSE tokens END AS tokens,
       visits, CASE WHEN total > 0 THEN 1 ELSE 0 END AS label
FROM (
  SELECT *, CASE WHEN total > 0 THEN js[CAST(floor({u2} * len(js)) AS INTEGER) + 1] END AS pj
  FROM (
    SELECT *, CASE WHEN total > 0 THEN {partners.format(i="pi")} END AS js
    FROM (
      SELECT *, list_position(list_transform(cnt, lambda c, k: list_sum(cnt[1:k]) > r), true) - 1 AS pi
      FROM (
        SELECT *, CAST(floor({u1} * total) AS BIGINT) AS r
        FROM (
          SELECT *, coalesce(list_sum(cnt), 0) AS total
          FROM (
            SELECT *, CASE WHEN n < 3 THEN [] ELSE
                   list_transform(range(0, n), lambda i: CASE WHEN i = 0 THEN 0 ELSE len({partners.format(i="i")}) END) END AS cnt
            FROM (SELECT *, len(tokens) AS n FROM seqs)))))))"""
