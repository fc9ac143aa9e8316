"""Cross-provider operators: consensus rates and what is derived from them.

The consensus of a currency pair on a date is the median of the providers'
clean rates. It is computed with one window over ``(base, quote, date)``, so
each provider row learns its group's median in the same pass and the outlier
check needs no join back. A group holds at most one row per provider, and
consensus tables are bounded by pairs times dates whatever the feed volume,
which bounds every per-date join below by the size of the currency master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_DATE = ("base", "quote", "date")
CONSENSUS_COLUMNS = ("base", "quote", "date", "providers", "consensus_rate", "min_rate", "max_rate")
PANEL_CURRENCIES = ("AUD", "CAD", "CHF", "GBP", "JPY", "USD")


def with_consensus(silver: DataFrame) -> DataFrame:
    """Silver rows plus their group's providers, consensus_rate, min_rate and max_rate.

    Also keeps ``_pos``, the row's 1-based position by rate inside its group.
    """
    w = Window.partitionBy(*PAIR_DATE).orderBy("rate", "provider_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = silver.select(
        *silver.columns,
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("providers"),
    )
    mid_lo = F.floor((F.col("providers") + 1) / 2)
    mid_hi = F.floor((F.col("providers") + 2) / 2)
    lo_rate = F.first(F.when(F.col("_pos") == mid_lo, F.col("rate")), ignorenulls=True).over(whole)
    hi_rate = F.first(F.when(F.col("_pos") == mid_hi, F.col("rate")), ignorenulls=True).over(whole)
    return ranked.select(
        *ranked.columns,
        ((lo_rate + hi_rate) / 2).alias("consensus_rate"),
        F.min("rate").over(whole).alias("min_rate"),
        F.max("rate").over(whole).alias("max_rate"),
    )


def consensus(silver: DataFrame) -> DataFrame:
    """One row per (base, quote, date): provider count, median rate and range."""
    return with_consensus(silver).where(F.col("_pos") == 1).select(*CONSENSUS_COLUMNS)


def outliers(silver: DataFrame, threshold_pct: float = 1.0, min_providers: int = 3) -> DataFrame:
    """Provider rates straying from a consensus of at least ``min_providers`` by more than the threshold."""
    dev = F.try_divide(F.col("rate") - F.col("consensus_rate"), F.col("consensus_rate")) * 100
    rows = with_consensus(silver).where(F.col("providers") >= min_providers).withColumn("_dev", dev)
    return rows.where(F.abs("_dev") > threshold_pct).select(
        "provider_id", "base", "quote", "date", "rate", "consensus_rate", F.round("_dev", 4).alias("deviation_pct")
    )


def provider_agreement(silver: DataFrame, threshold_pct: float = 1.0, min_providers: int = 3) -> DataFrame:
    """Per provider: how often its rates sit within ``threshold_pct`` of a consensus of ``min_providers`` or more.

    Returns compared_rates, agreeing_rates, agreement_share and the mean
    absolute deviation from the consensus in percent (4 places). Providers
    that never share a pair and date with enough others do not appear.
    """
    dev = F.abs(F.try_divide(F.col("rate") - F.col("consensus_rate"), F.col("consensus_rate")) * 100)
    rows = with_consensus(silver).where(F.col("providers") >= min_providers).withColumn("_dev", dev)
    per = rows.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("compared_rates"),
        F.count_if(F.col("_dev") <= threshold_pct).alias("agreeing_rates"),
        F.avg("_dev").alias("_mean"),
    )
    return per.select(
        "provider_id", "compared_rates", "agreeing_rates",
        (F.col("agreeing_rates") / F.col("compared_rates")).alias("agreement_share"),
        F.round("_mean", 4).alias("mean_abs_deviation_pct"),
    )


def priority_rates(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Per pair and date, the rate of the most preferred provider that published it.

    Lower priority values win; unranked or unknown providers come after all
    ranked ones; remaining ties go to the lowest provider id.
    """
    ranks = providers.select("provider_id", "priority").dropDuplicates(["provider_id"])
    joined = silver.join(ranks, "provider_id", "left")
    best = F.min(F.struct(F.col("priority").isNull().alias("unranked"), "priority", "provider_id", "rate")).alias("_b")
    return joined.groupBy(*PAIR_DATE).agg(best).select(
        *PAIR_DATE, F.col("_b.provider_id").alias("provider_id"), F.col("_b.rate").alias("rate")
    )


def pivot_legs(consensus_rows: DataFrame, pivot: str = "EUR") -> DataFrame:
    """Per date, every currency quoted against ``pivot`` with its rate, plus the pivot at 1."""
    legs = consensus_rows.where((F.col("base") == pivot) & (F.col("quote") != pivot)).select(
        "date", F.col("quote").alias("ccy"), F.col("consensus_rate").alias("leg")
    )
    pivot_rows = legs.select("date").distinct().select("date", F.lit(pivot).alias("ccy"), F.lit(1.0).alias("leg"))
    return legs.unionByName(pivot_rows)


def cross_rates(consensus_rows: DataFrame, pivot: str = "EUR") -> DataFrame:
    """Rate between every ordered pair of currencies quoted against the pivot on a date."""
    legs = pivot_legs(consensus_rows, pivot)
    a = legs.select("date", F.col("ccy").alias("from_ccy"), F.col("leg").alias("from_leg"))
    b = legs.select("date", F.col("ccy").alias("to_ccy"), F.col("leg").alias("to_leg"))
    pairs = a.join(b, "date").where(F.col("from_ccy") != F.col("to_ccy"))
    return pairs.select("date", "from_ccy", "to_ccy", (F.col("to_leg") / F.col("from_leg")).alias("cross_rate"))


def rebase(consensus_rows: DataFrame, new_base: str = "USD", pivot: str = "EUR") -> DataFrame:
    """Every pivot-quoted currency expressed against ``new_base``: the (new_base, q) cross rates.

    Only the new base's leg is joined to each date, instead of forming every pair.
    """
    legs = pivot_legs(consensus_rows, pivot)
    base_leg = legs.where(F.col("ccy") == new_base).select("date", F.col("leg").alias("base_leg"))
    joined = legs.where(F.col("ccy") != new_base).join(base_leg, "date")
    return joined.select(
        "date", F.lit(new_base).alias("base"), F.col("ccy").alias("quote"),
        (F.col("leg") / F.col("base_leg")).alias("rate"),
    )


def inverse_consistency(consensus_rows: DataFrame) -> DataFrame:
    """Consensus rates quoted both ways on a date, with how far their product strays from 1."""
    ab = consensus_rows.where(F.col("base") < F.col("quote")).select(
        "date", F.col("base").alias("a"), F.col("quote").alias("b"), F.col("consensus_rate").alias("rate_ab")
    )
    ba = consensus_rows.where(F.col("base") > F.col("quote")).select(
        "date", F.col("quote").alias("a"), F.col("base").alias("b"), F.col("consensus_rate").alias("rate_ba")
    )
    joined = ab.join(ba, ["date", "a", "b"])
    return joined.select(
        "date", "a", "b", "rate_ab", "rate_ba",
        F.round((F.col("rate_ab") * F.col("rate_ba") - 1) * 100, 4).alias("gap_pct"),
    )


def triangular_arbitrage(consensus_rows: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Three-currency cycles of directly quoted rates whose product strays from 1."""
    edges = consensus_rows.select("date", "base", "quote", F.col("consensus_rate").alias("r"))
    e1 = edges.select("date", F.col("base").alias("a"), F.col("quote").alias("b"), F.col("r").alias("r1"))
    e2 = edges.select("date", F.col("base").alias("b"), F.col("quote").alias("c"), F.col("r").alias("r2"))
    e3 = edges.select("date", F.col("base").alias("c"), F.col("quote").alias("a"), F.col("r").alias("r3"))
    two = e1.where(F.col("a") < F.col("b")).join(e2, ["date", "b"]).where(
        (F.col("a") < F.col("c")) & (F.col("b") != F.col("c"))
    )
    cycles = two.join(e3, ["date", "c", "a"])
    product = F.col("r1") * F.col("r2") * F.col("r3")
    return cycles.select("date", "a", "b", "c", product.alias("product")).where(
        F.abs(F.col("product") - 1) > threshold
    )


def panel(consensus_rows: DataFrame, base: str = "EUR", currencies: tuple[str, ...] = PANEL_CURRENCIES) -> DataFrame:
    """One row per date with the consensus rate of each listed currency as a column."""
    rows = consensus_rows.where((F.col("base") == base) & F.col("quote").isin(list(currencies)))
    wide = rows.groupBy("date").pivot("quote", list(currencies)).agg(F.first("consensus_rate"))
    return wide.select("date", *[F.col(c).alias(c.lower()) for c in currencies])


def monthly_average(consensus_rows: DataFrame) -> DataFrame:
    """Monthly mean of the daily consensus rates of each pair, each date weighted equally."""
    return consensus_rows.groupBy("base", "quote", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("consensus_rate").alias("average_rate")
    )


def change_correlation(consensus_rows: DataFrame, min_dates: int = 30) -> DataFrame:
    """Pearson correlation of daily consensus changes between quote currencies of one base."""
    w = Window.partitionBy("base", "quote").orderBy("date")
    changes = consensus_rows.select(
        "base", "quote", "date",
        (F.col("consensus_rate") / F.lag("consensus_rate").over(w) - 1).alias("chg"),
    ).where(F.col("chg").isNotNull())
    a = changes.select("base", "date", F.col("quote").alias("quote_a"), F.col("chg").alias("x"))
    b = changes.select("base", "date", F.col("quote").alias("quote_b"), F.col("chg").alias("y"))
    paired = a.join(b, ["base", "date"]).where(F.col("quote_a") < F.col("quote_b"))
    stats = paired.groupBy("base", "quote_a", "quote_b").agg(
        F.count(F.lit(1)).alias("observations"), F.corr("x", "y").alias("correlation")
    )
    return stats.where(F.col("observations") >= min_dates).select(
        "base", "quote_a", "quote_b", "observations",
        F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"),
    )


def strength_index(legs: DataFrame, dates: DataFrame, pivot: str = "EUR") -> DataFrame:
    """Per date and currency, its move against the mean of all others, and the index that adds these up from 100.

    ``legs`` has each currency's last rate on every calendar day from its
    first to its last one; ``dates`` the days with any rate. The pivot itself
    is present on all of them at rate 1. All groups are bounded by the
    currencies or by the calendar.
    """
    present = legs.select(F.col("day").alias("date"), F.col("ccy").alias("currency"), "leg").join(dates, "date", "left_semi")
    present = present.union(dates.select("date", F.lit(pivot), F.lit(1.0)))
    in_order = Window.partitionBy("currency").orderBy("date")
    that_day = Window.partitionBy("date")
    moves = present.withColumn("move", F.ln(F.lag("leg").over(in_order) / F.col("leg")))
    others = F.count("move").over(that_day) - 1
    change = F.when(others > 0, F.col("move") - F.try_divide(F.sum("move").over(that_day) - F.col("move"), others))
    return moves.withColumn("strength_change", change).select(
        "date", "currency", "strength_change", (100 * F.exp(F.coalesce(F.sum("strength_change").over(in_order), F.lit(0.0)))).alias("strength_index")
    )


def without_providers(silver: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Every consensus rate that withdrawing providers (``provider_id``) changes or removes, before and after.

    One row per pair and date for which a withdrawn provider has a rate, also
    if the rate happens to stay the same.
    """
    marked = silver.join(withdrawn.select("provider_id", F.lit(True).alias("_out")), "provider_id", "left")
    touched = marked.where("_out").select(*PAIR_DATE).distinct()
    count_rate = lambda rows, name: consensus(rows).select(*PAIR_DATE, F.col("providers").alias(f"{name}_providers"), F.col("consensus_rate").alias(f"{name}_rate"))
    rows = marked.join(touched, list(PAIR_DATE), "left_semi")
    before, after = count_rate(rows.drop("_out"), "old"), count_rate(rows.where("_out is null").drop("_out"), "new")
    return before.join(after, list(PAIR_DATE), "left").select(
        *PAIR_DATE, "old_providers", "old_rate", F.coalesce("new_providers", F.lit(0)).cast("bigint").alias("new_providers"), "new_rate")
