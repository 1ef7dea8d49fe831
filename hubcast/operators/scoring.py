"""Scoring and ranking: weighted interval score, relative skill, ranks.

The scores follow Bracher et al. (2021).  A unit's score is ``2/n`` times a
sum over its quantile rows, so no interval bounds need to be paired by a
join: one ``groupBy`` per unit computes every part.  All contest-level
columns (relative skill, model counts, ranks) are windows over a single
partitioning by contest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubcast.functions.levels import level_number
from hubcast.operators.submissions import current_submissions
from hubcast.operators.truth import evaluation_truth, nan_to_null
from hubcast.session import cut_lineage
from hubcast.sources.hub_tables import partitions_for

TASK = ["origin_date", "target", "horizon", "target_end_date", "location"]
UNIT = ["model_id"] + TASK
CONTEST = TASK + ["metric"]
BASELINE_MODEL = "hubcore-flatline"
CLAMP = 10.0


def join_truth(forecasts: DataFrame, truth: DataFrame, keep=None, sources=None, current: bool = False) -> DataFrame:
    """Quantile rows of current submissions paired with their observed truth.

    ``forecasts`` is raw ``model_output``; ``truth`` is raw ``target_truth``.
    Median rows, unparseable levels and rows without truth are dropped.
    ``keep`` optionally narrows the current rows (say, to one origin); it is
    applied after each file's newest upload is found over all its rows, and
    reaches the scan.  ``sources`` names the truth source, or several, of each target.
    ``current`` tells that ``forecasts`` come from a submission store, which returns nothing but
    each file's newest upload without repeats, so neither is looked for again.
    """
    wanted = F.col("output_type") == "quantile"
    if keep is not None:
        wanted = wanted & keep
    # Partitioned once by task: the unit aggregate and the contest windows
    # group by supersets of these keys, so neither shuffles again.
    if current:
        rows = forecasts.where(wanted).repartition(partitions_for(forecasts), *TASK)
    else:
        rows = current_submissions(forecasts, cluster_by=TASK, keep=wanted)
    return with_truth(rows, evaluation_truth(truth, sources))


def with_truth(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Quantile ``rows`` with a readable level, each with the ``observed`` value of its target, location and end date."""
    rows = rows.withColumn("level", level_number(F.col("output_type_id"))).where(F.col("level").isNotNull())
    observed = observed.select("target", "location", F.col("truth_date").alias("target_end_date"), F.col("value").alias("truth"))
    return rows.join(observed, ["target", "location", "target_end_date"], "inner").select(*UNIT, "level", "value", "truth")


def weighted_interval_score(joined: DataFrame, unit: list[str] = UNIT, more: dict[str, Column] | None = None) -> DataFrame:
    """Per ``unit``: interval score, dispersion, under/overprediction and median error, and the aggregates named in ``more``."""
    t, q, y = F.col("level"), F.col("value"), F.col("truth")
    half = F.lit(0.5)
    pinball = (F.when(y < q, 1.0).otherwise(0.0) - t) * (q - y)
    dispersion = F.when(t < half, -t * q).when(t > half, (1 - t) * q).otherwise(0.0)
    over = F.greatest(q - y, F.lit(0.0))
    under = F.greatest(y - q, F.lit(0.0))
    over_term = F.when(t < half, over).when(t == half, over / 2).otherwise(0.0)
    under_term = F.when(t > half, under).when(t == half, under / 2).otherwise(0.0)
    # Levels in millionths, to test symmetry around 0.5 exactly.
    micro = F.round(t * 1_000_000).cast("long")
    agg = joined.groupBy(*unit).agg(
        F.count("*").alias("n"),
        F.sum(pinball).alias("s_is"),
        F.sum(dispersion).alias("s_disp"),
        F.sum(under_term).alias("s_under"),
        F.sum(over_term).alias("s_over"),
        F.max(F.when(t == half, F.abs(y - q))).alias("ae"),
        F.bool_or(q.isNull() | F.isnan(q)).alias("missing"),
        F.sort_array(F.collect_list(micro)).alias("levels"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )
    symmetric = F.col("levels") == F.sort_array(F.transform("levels", lambda k: F.lit(1_000_000) - k))
    scale = F.lit(2.0) / F.col("n")
    ok = ~F.col("missing")

    def part(c: str):
        return F.when(ok & symmetric, scale * F.col(c))

    return agg.select(
        *unit,
        F.when(ok, scale * F.col("s_is")).alias("interval_score"),
        part("s_disp").alias("dispersion"),
        part("s_under").alias("underprediction"),
        part("s_over").alias("overprediction"),
        F.when(ok, F.col("ae")).alias("ae_median"),
        *(more or ()),
    )


def scores_long(scores: DataFrame, digits: int = 9) -> DataFrame:
    """Long form: team and model split from ``team-model``, rows for WIS and AE."""
    parts = F.split(F.col("model_id"), "-")
    return scores.select(
        *TASK,
        parts[0].alias("team_id"),
        F.when(F.size(parts) > 1, parts[1]).alias("model_id"),
        F.inline(
            F.array(
                F.struct(F.lit("WIS").alias("metric"), F.round("interval_score", digits).alias("value_absolute")),
                F.struct(F.lit("AE").alias("metric"), F.round("ae_median", digits).alias("value_absolute")),
            )
        ),
    )


def _contest() -> Window:
    return Window.partitionBy(*CONTEST)


def relative_skill(long: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """``log2(b / x)`` against the baseline's score ``b`` in the same contest.

    A zero or infinite score on one side gives +10 or -10; rows without a baseline,
    with a NULL score or with 0/0 are dropped.  Finite ratios are not clamped.
    """
    team, model = baseline.split("-", 1)
    is_base = (F.col("team_id") == team) & (F.col("model_id") == model)
    b = F.max(F.when(is_base, F.col("value_absolute"))).over(_contest())
    x, infinite = F.col("value_absolute"), F.lit(float("inf"))
    rel = (
        F.when((x == infinite) & (F.col("b") < infinite), F.lit(-CLAMP))
        .when((F.col("b") == infinite) & (x < infinite), F.lit(CLAMP))
        .when((F.col("b") > 0) & (x > 0), F.log2(F.col("b") / x))
        .when((F.col("b") > 0) & (x == 0), F.lit(CLAMP))
        .when((F.col("b") == 0) & (x > 0), F.lit(-CLAMP))
    )
    return (
        long.withColumn("b", b)
        .withColumn("value_relative", nan_to_null(rel))
        .where(F.col("value_relative").isNotNull())
        .drop("b")
    )


def count_models(skill: DataFrame, by_team: bool = False) -> DataFrame:
    """``n_models``: distinct model abbreviations per contest.

    Two teams' models of the same abbreviation count once, as published; with
    ``by_team`` each (team, model) pair counts, so a rank never exceeds it.
    """
    key = F.struct("team_id", "model_id") if by_team else F.col("model_id")
    return skill.withColumn("n_models", F.size(F.collect_set(key).over(_contest())).cast("int"))


def rank_models(skill: DataFrame) -> DataFrame:
    """Ascending rank of ``value_absolute``; ties share the lowest rank."""
    return skill.withColumn(
        "rank", F.rank().over(_contest().orderBy("value_absolute")).cast("int")
    )


def rank_score(skill: DataFrame) -> DataFrame:
    """``(max - x) / (max - min)`` per contest; one row scores 0, all-equal rows 1."""
    w = _contest()
    hi, lo, n = F.max("value_absolute").over(w), F.min("value_absolute").over(w), F.count("*").over(w)
    x = F.col("value_absolute")
    return skill.withColumn(
        "rank_score",
        F.when(n == 1, F.lit(0.0)).when(hi == lo, F.lit(1.0)).otherwise((hi - x) / (hi - lo)),
    )


LEADERBOARD_COLUMNS = TASK + [
    "team_id", "model_id", "metric", "value_absolute", "value_relative", "n_models", "rank", "rank_score",
]


def leaderboard(forecasts: DataFrame, truth: DataFrame, baseline: str = BASELINE_MODEL, keep=None, sources=None, current: bool = False) -> DataFrame:
    """Join, score, reshape, compare, count and rank: the published score table.

    ``keep``, ``sources`` and ``current`` narrow the scored rows and pick the truth as in :func:`join_truth`; contests never
    span origins, so narrowing to whole origins leaves their rows unchanged.
    """
    return score_table(weighted_interval_score(join_truth(forecasts, truth, keep, sources, current)), baseline)


def score_table(scores: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Unit scores reshaped, compared with the baseline, counted and ranked."""
    return (
        scores_long(scores)
        .transform(lambda d: relative_skill(d, baseline))
        .transform(count_models)
        .transform(rank_models)
        .transform(rank_score)
        .select(*LEADERBOARD_COLUMNS)
    )


def multi_source_leaderboard(forecasts: DataFrame, truth: DataFrame, sources: list[str], baseline: str = BASELINE_MODEL) -> DataFrame:
    """The score table against truth of several sources in order of preference; ``data_source`` names the one that was used."""
    observed = cut_lineage(evaluation_truth(truth, sources))
    rows = current_submissions(forecasts, cluster_by=TASK, keep=F.col("output_type") == "quantile")
    used = observed.select("target", "location", F.col("truth_date").alias("target_end_date"), "data_source")
    board = score_table(weighted_interval_score(with_truth(rows, observed)), baseline)
    return board.join(used, ["target", "location", "target_end_date"]).select(*TASK, "team_id", "model_id", "metric", "data_source", *LEADERBOARD_COLUMNS[-5:])


def score_sums(scores: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per ``by``, ``model_id`` and ``other``: both models' summed scores (``ours``, ``theirs``) and count ``n`` of the units that both forecast.

    ``by`` are columns of a unit.  Missing and infinite scores do not count.
    """
    score = F.col("interval_score")
    finite = scores.where(score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf")))
    met = finite.groupBy(*TASK).agg(F.collect_list(F.struct("model_id", score.alias("score"))).alias("scored"))
    keys = met.select(*by).columns
    return (
        met.select(*by, F.explode("scored").alias("a"), "scored")
        .select(*keys, "a", F.explode("scored").alias("b"))
        .groupBy(*keys, F.col("a.model_id").alias("model_id"), F.col("b.model_id").alias("other"))
        .agg(F.sum("a.score").alias("ours"), F.sum("b.score").alias("theirs"), F.count("*").alias("n"))
    )


def mean_ratio(sums: DataFrame, by: list[str]) -> DataFrame:
    """``theta`` of each model per ``by``, from the sums of :func:`score_sums`: the geometric mean of its ratios, that to itself included."""
    itself = F.col("other") == F.col("model_id")
    ratio = F.when(itself, 0.0).when((F.col("ours") != 0) & (F.col("theirs") != 0), F.log(F.col("ours") / F.col("theirs")))
    return sums.withColumn("ratio", ratio).groupBy(*by, "model_id").agg(
        F.max(F.when(itself, F.col("n"))).alias("n_units"),
        (F.count("ratio") - 1).cast("int").alias("n_opponents"),
        F.exp(F.avg("ratio")).alias("theta"),
    )


def pairwise_skill(scores: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """How each model compares with all others, every pair scored only on the units that both forecast.

    ``scores`` holds ``interval_score`` per unit.  Per target, the ratio of two models' summed scores over their shared units compares
    them, and ``theta`` is the geometric mean of a model's ratios, that to itself included; below 1 is better.  Pairs with a sum of 0 do not
    count.  ``relative_theta`` is in the unit of the baseline.  Pairs are formed inside a unit, of which each model has one
    score at most, and summed before they leave the task.
    """
    theta = mean_ratio(score_sums(scores, ["target"]), ["target"])
    base = F.max(F.when(F.col("model_id") == baseline, F.col("theta"))).over(Window.partitionBy("target"))  # one row per model
    return theta.withColumn("relative_theta", F.col("theta") / base)


def interval_coverage(joined: DataFrame, widths=(50, 95)) -> DataFrame:
    """Share of units whose central ``w``% interval contains the truth.

    Both bounds of every width come from one conditional aggregate per unit.
    """
    micro = F.round(F.col("level") * 1_000_000).cast("long")
    bound_aggs, per_width = [], []
    for w in widths:
        lo = round((100 - w) * 5_000)  # lower level (1 - w/100)/2 in millionths
        hi = 1_000_000 - lo
        bound_aggs += [
            F.max(F.when(micro == lo, nan_to_null(F.col("value")))).alias(f"lo_{w}"),
            F.max(F.when(micro == hi, nan_to_null(F.col("value")))).alias(f"hi_{w}"),
        ]
        per_width.append(
            F.struct(F.lit(w).alias("width"), F.col(f"lo_{w}").alias("lower"), F.col(f"hi_{w}").alias("upper"))
        )
    units = joined.groupBy(*UNIT).agg(F.max("truth").alias("truth"), *bound_aggs)
    bounds = units.select("model_id", "target", "horizon", "truth", F.inline(F.array(*per_width)))
    has = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    covers = has & (F.col("lower") <= F.col("truth")) & (F.col("truth") <= F.col("upper"))
    return (
        bounds.groupBy("model_id", "target", "horizon", "width")
        .agg(F.count_if(has).alias("n_units"), F.count_if(covers).alias("n_cover"))
        .where(F.col("n_units") > 0)
        .select("model_id", "target", "horizon", F.col("width").cast("int"), "n_units",
                (F.col("n_cover") / F.col("n_units")).alias("coverage"))
    )


def model_skill_summary(board: DataFrame) -> DataFrame:
    """Per model, target and metric: rows, mean scores and share of first ranks."""
    return board.groupBy("team_id", "model_id", "target", "metric").agg(
        F.count("*").alias("n"),
        F.avg("value_absolute").alias("mean_absolute"),
        F.avg("value_relative").alias("mean_relative"),
        F.avg("rank_score").alias("mean_rank_score"),
        (F.count_if(F.col("rank") == 1) / F.count("*")).alias("share_first"),
    )
