"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target word count gives each of its documents a fractional number of copies. The
fractions are rounded pairwise: expected words are randomly transferred between two documents until
one of them is rounded up or down. The other carries the remainder into the next step of a tree
aggregation. Every document's expected number of copies is preserved, and each source deviates from
its target by less than one document.

Only built-in Spark functions are used. No task holds more than one tree node of a source, and all
random draws are hashes of the data, so results are deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playtally.llm.tables import DocumentKeys, materialize
from playtally.operators.frames import union_all
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_window_columns, row_number, running_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Weights by source name, or a sequence of weights assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def _with_global_running_values(
    df: DataFrame, order_by: Sequence[str], **calculations
) -> DataFrame:
    """Add running calculations over the whole DataFrame, splitting it into slices if it is large."""
    return with_window_columns(
        df.withColumn("all", lit(0)), ["all"], order_by, **calculations
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked = _with_global_running_values(
        sources.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        rank=row_number(),
    )
    weight_array = array(*(lit(float(value)) for value in weights))
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(*sources.columns, weight_array[weight_index].alias("weight"))


def source_targets(
    sources: DataFrame, weights: Weights, budget_share: float, max_copies: float
) -> DataFrame:
    """Add a `target` for each `source`: its weighted share of the word budget, up to its cap.

    Budget that capped sources cannot use is redistributed to the others by weight. Sources reach
    their caps in order of cap / weight. Treating each prefix of that order as capped gives a
    candidate words-per-weight rate for the remaining sources, and the maximum is the correct rate.
    """
    sources = _assign_weights(sources, weights).withColumn(
        "cap", col("source_size") * max_copies
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weight, cap = col("weight"), col("cap")
    prefix_sums = _with_global_running_values(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        ["full_at", "source"],
        caps=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_words = (total_words or 0) * budget_share - (col("caps") - cap)
    remaining_weight = (total_weight or 0) - (col("weights") - weight)
    words_per_weight = (
        prefix_sums.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(weight * words_per_weight, cap)).drop(
        "cap"
    )


def _uniform(*cols: Column) -> Column:
    return pmod(xxhash64(*cols), 2**53) / 2**53


def _pivotal_step(state: Column, candidate: Column, random_value: Column) -> Column:
    """Transfer expected words between the pivot and a candidate until one is rounded up or down."""
    pivot = state["pivot"]
    # One document takes as much mass as possible from the other. The selection probabilities
    # preserve both expected values.
    pivot_gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
    candidate_gain = least(candidate["size"] - candidate["mass"], pivot["mass"])

    def build_state(entry: Column, mass: Column, selected: Column) -> Column:
        return struct(
            entry.withField("mass", mass).alias("pivot"), selected.alias("chosen")
        )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        total_mass = pivot["mass"] + candidate["mass"]
        updated_selection = concat(state["chosen"], array(recipient["unit"]))
        rounded_up_state = build_state(
            donor, total_mass - recipient["size"], updated_selection
        )
        return when(total_mass >= recipient["size"], rounded_up_state).otherwise(
            build_state(recipient, total_mass, state["chosen"])
        )

    pivot_is_recipient = random_value * (pivot_gain + candidate_gain) < candidate_gain
    return when(pivot_is_recipient, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _round_fractions(
    units: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the sampling units whose `fraction` is rounded up to a full copy."""
    num_leaves = ceil(col("source_units") / fan_in)
    size = col("size") * col("rows")
    pending = units.filter((col("fraction") > 0) & (size > 0)).select(
        "source",
        pmod(xxhash64("unit", lit(seed)), num_leaves).alias("node"),
        struct(
            "unit", size.alias("size"), (size * col("fraction")).alias("mass")
        ).alias("pivot"),
    )
    selected_dfs = []
    level = 0
    entries = col("entries")
    while fan_in**level < max_source_units:
        level += 1
        level_salt = lit(f"duel {seed} {level}")
        outcome = aggregate(
            F.slice(entries, 2, F.size(entries)),
            struct(
                entries[0].alias("pivot"), array().cast("array<bigint>").alias("chosen")
            ),
            lambda state, candidate: _pivotal_step(
                state, candidate, _uniform(candidate["unit"], level_salt)
            ),
        )
        nodes = materialize(
            pending.groupBy("source", "node")
            .agg(sort_array(collect_list("pivot")).alias("entries"))
            .select("source", "node", outcome.alias("outcome")),
            "duels",
        )
        selected_dfs.append(nodes.select(explode("outcome.chosen").alias("unit")))
        parent = floor(col("node") / fan_in)
        pending = nodes.select("source", parent.alias("node"), "outcome.pivot")

    final_pivots = pending.select("pivot.*")
    is_selected = _uniform(col("unit"), lit(f"last {seed}")) * col("size") < col("mass")
    return union_all([*selected_dfs, final_pivots.filter(is_selected).select("unit")])


def _sampling_unit_key(docs: DataFrame) -> Column:
    return xxhash64(DocumentKeys.of(docs).key, "source")


def _plan_units(
    docs: DataFrame,
    unit: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget_share < 0 or fan_in < 2:
        raise ValueError(
            "Give weights and a budget share of 0 or more, and a fan-in above 1."
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    units = materialize(
        docs.groupBy(
            unit.alias("unit"), "doc_id", "source", word_count.alias("size")
        ).agg(count("*").alias("rows")),
        "sizes",
    )
    sources = materialize(
        units.groupBy("source").agg(
            F.sum(col("size") * col("rows")).alias("source_size"),
            count("*").alias("source_units"),
        ),
        "sources",
    )
    max_source_units = sources.agg(F.max("source_units")).first()[0] or 0
    targets = materialize(
        source_targets(sources, weights, budget_share, max_copies), "targets"
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = lookup_join(
        units, targets, ["source"], spread_by="unit", how="inner"
    ).withColumns(
        {
            "whole": floor(sampling_rate),
            "fraction": sampling_rate - floor(sampling_rate),
        }
    )
    rounded_up = _round_fractions(units, max_source_units, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = when(col("size") > 0, col("whole") + coalesce("extra", lit(0))).otherwise(
        0
    )
    return units.join(rounded_up.distinct(), "unit", "left").withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return a sampling plan with one row per row of `docs`.

    Each row has the document's word count (`size`), its source's `target`, the number of `copies`
    and the number of words sampled (`taken`).

    A sequence of `weights` is assigned round-robin to the sources in code point order, nulls last.
    With a mapping, unlisted sources have weight 0. Supported `options` are `budget_share` (ratio of
    output words to corpus words, default 1), `max_copies` (default 3), the aggregation tree's
    `fan_in` (default 64) and `seed` (default 0).

    A null source is treated as a regular source. Texts that are null or contain no words have size
    0 and are never sampled. Duplicate rows (same id, text and source) are each counted and get the
    same number of copies. Other columns are ignored, and empty input produces an empty plan.
    """
    return (
        _plan_units(docs, _sampling_unit_key(docs), weights, **options)
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .withColumn("taken", col("size") * col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def draw_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Sample the corpus according to `plan_mix`, returning one row per copy.

    Copies are numbered from 1 in `copy`, which replaces any existing column of that name. All other
    columns are preserved.
    """
    unit = _sampling_unit_key(docs)
    plan = _plan_units(docs, unit, weights, **options).filter("copies > 0")
    return (
        docs.drop("copy")
        .select(unit.alias("unit"), struct("*").alias("row"))
        .join(plan.select("unit", "copies"), "unit")
        .select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))
    )
