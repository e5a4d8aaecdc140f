"""Demand and basket analysis: elasticity around price changes, inferred visits,
co-purchase graph and the per-service profile.

Range joins always pair a small table (price changes, tests) with ledger lines
pre-aggregated to one row per (clinic, service, day), on the equi keys
(clinic, service) plus a date condition bounded by the event window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import any_null, pct
from .kpis import clinic_horizon


def _label(abs_e):
    return F.when(abs_e < 0.3, "inelastic").when(abs_e < 0.8, "moderate").otherwise("elastic")


def price_change_events(history: DataFrame, window_days: int = 30) -> DataFrame:
    """Adjacent price runs with different prices; latest change per (service, before, after)."""
    w = Window.partitionBy("clinic_id", "service_code").orderBy("first_seen")
    h = history.withColumn("prev_price", F.lag("price").over(w)).withColumn(
        "prev_first", F.lag("first_seen").over(w))
    ev = h.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price"))
                 & (F.col("prev_price") > 0)).select(
        "clinic_id", "service_code",
        F.col("prev_price").alias("price_before"), F.col("price").alias("price_after"),
        F.greatest("prev_first", F.date_sub("first_seen", window_days)).alias("before_start"),
        F.col("first_seen").alias("change_date"),
        F.least(F.date_add("last_seen", 1), F.date_add("first_seen", window_days)).alias("after_end"),
    )
    latest = Window.partitionBy("clinic_id", "service_code", "price_before", "price_after").orderBy(
        F.col("change_date").desc())
    return ev.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")


def price_elasticity(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Raw elasticity per price change from paid lines per sale day before and after.

    Returns unrounded helper columns (``vol_pct_raw``, ``price_pct_raw``,
    ``e_raw``) next to the stored, rounded ones.
    """
    e = events.alias("e")
    d = daily.alias("d")
    j = e.join(
        d,
        (F.col("e.clinic_id") == F.col("d.clinic_id")) & (F.col("e.service_code") == F.col("d.service_code"))
        & (F.col("d.txn_date") >= F.col("e.before_start")) & (F.col("d.txn_date") < F.col("e.after_end")),
        "left",
    )
    before = F.col("d.txn_date") < F.col("e.change_date")
    after = F.col("d.txn_date") >= F.col("e.change_date")
    agg = j.groupBy(*[F.col(f"e.{c}") for c in events.columns]).agg(
        F.count_if(before).alias("days_before"),
        F.count_if(after).alias("days_after"),
        F.coalesce(F.sum(F.when(before, F.col("d.n"))), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(F.when(after, F.col("d.n"))), F.lit(0)).alias("lines_after"),
    )
    # Rates are lines per sale day, kept as fractions (numerator, denominator) so that percentages and the
    # elasticity are exact decimals: values that fall on a rounding half round away from zero as written.
    d0 = F.lit(0).cast("decimal(24,0)")
    d1 = F.lit(1).cast("decimal(24,0)")
    lb, db = F.col("lines_before").cast("decimal(24,0)"), F.col("days_before").cast("decimal(24,0)")
    la, da = F.col("lines_after").cast("decimal(24,0)"), F.col("days_after").cast("decimal(24,0)")
    agg = agg.select(
        "*",
        F.when(db > 0, lb).otherwise(d0).alias("rb_n"), F.when(db > 0, db).otherwise(d1).alias("rb_d"),
        F.when(da > 0, la).otherwise(d0).alias("ra_n"), F.when(da > 0, da).otherwise(d1).alias("ra_d"),
    ).where((F.col("rb_n") != 0) | (F.col("ra_n") != 0))
    rb_n, rb_d, ra_n, ra_d = (F.col(c) for c in ("rb_n", "rb_d", "ra_n", "ra_d"))
    pb, pa = F.col("price_before"), F.col("price_after")
    vol_num = ((ra_n * rb_d - rb_n * ra_d) * 100).cast("decimal(24,0)")
    vol_den = (ra_d * rb_n).cast("decimal(24,0)")
    price_pct = ((pa - pb) * 100).cast("decimal(24,2)") / pb
    e_num = ((ra_n * rb_d - rb_n * ra_d) * pb).cast("decimal(26,3)")
    e_den = (ra_d * rb_n * (pa - pb)).cast("decimal(26,3)")
    agg = agg.select(
        "*",
        (rb_n / rb_d).alias("rate_before"), (ra_n / ra_d).alias("rate_after"),
        price_pct.alias("price_pct_raw"),
        F.when(rb_n > 0, vol_num / vol_den).alias("vol_pct_raw"),
        F.when((rb_n > 0) & (pa != pb), e_num / e_den).alias("e_raw"),
        vol_num.alias("vol_num"), vol_den.alias("vol_den"),
    )
    unknown = (F.col("rate_before") == 0) | (F.col("days_after") == 0) | (F.col("price_pct_raw") == 0)
    md = F.least("days_before", "days_after")
    return agg.select(
        "clinic_id", "service_code", "price_before", "price_after",
        F.round("price_pct_raw", 1).cast("decimal(10,1)").alias("price_change_pct"),
        F.round("rate_before", 0).cast("int").alias("volume_before"),
        F.round("rate_after", 0).cast("int").alias("volume_after"),
        F.round("vol_pct_raw", 1).cast("decimal(10,1)").alias("volume_change_pct"),
        F.round("e_raw", 3).cast("decimal(12,3)").alias("elasticity"),
        F.when(unknown, "unknown").otherwise(_label(F.abs("e_raw"))).alias("elasticity_label"),
        md.cast("int").alias("measured_days"),
        F.when(md >= 60, "high").when(md >= 30, "medium").otherwise("low").alias("confidence"),
        "before_start", "change_date", "after_end", "price_pct_raw", "vol_pct_raw", "e_raw",
        "rate_before", "days_after", "vol_num", "vol_den",
    )


def adjusted_elasticity(elasticity: DataFrame, monthly: DataFrame) -> DataFrame:
    """Elasticity net of clinic-wide volume growth between the months around each change."""
    el = elasticity.alias("x")
    m = monthly.select("clinic_id", "month_date", "lines_per_day").alias("m")
    bm, cm, am = (F.trunc(F.col(f"x.{c}"), "month") for c in ("before_start", "change_date", "after_end"))
    j = el.join(m, (F.col("x.clinic_id") == F.col("m.clinic_id")) & (F.col("m.month_date") >= bm)
                & (F.col("m.month_date") <= am), "left")
    mv = F.col("m.month_date")
    lpd = F.col("m.lines_per_day")
    g = j.groupBy(*[F.col(f"x.{c}") for c in elasticity.columns]).agg(
        F.sum(F.when((mv >= bm) & (mv <= cm), lpd)).alias("sb"), F.count_if((mv >= bm) & (mv <= cm)).alias("cb"),
        F.sum(F.when((mv >= cm) & (mv <= am), lpd)).alias("sa"), F.count_if((mv >= cm) & (mv <= am)).alias("ca"),
    )
    # growth = (sa/ca - sb/cb) / (sb/cb) * 100 = g_num / g_den, exact.
    sb, cb = F.col("sb").cast("decimal(24,1)"), F.col("cb").cast("decimal(24,0)")
    sa, ca = F.col("sa").cast("decimal(24,1)"), F.col("ca").cast("decimal(24,0)")
    g_num = ((sa * cb - sb * ca) * 100).cast("decimal(26,2)")
    g_den = (ca * sb).cast("decimal(26,2)")
    has_growth = (F.col("sb") > 0) & (F.col("ca") > 0)
    g = g.withColumn("growth_raw", F.when(has_growth, g_num / g_den))
    # (vol - growth) / price_pct with vol = vn/vd, growth = gn/gd, price_pct = 100 (pa - pb) / pb.
    vn, vd = F.col("vol_num").cast("decimal(38,2)"), F.col("vol_den").cast("decimal(38,2)")
    diff_num = (vn * g_den - g_num * vd).cast("decimal(30,4)")
    diff_den = (vd * g_den).cast("decimal(30,4)")
    pb, pa = F.col("price_before"), F.col("price_after")
    adj_num = (diff_num * pb).cast("decimal(30,4)")
    adj_den = (diff_den * (pa - pb) * 100).cast("decimal(30,4)")
    ok = has_growth & F.col("vol_pct_raw").isNotNull()
    g = g.withColumn("diff_raw", F.when(ok, diff_num / diff_den))
    g = g.withColumn("adj_raw", F.when(ok & F.col("e_raw").isNotNull(), adj_num / adj_den))
    unknown = (F.col("rate_before") == 0) | (F.col("days_after") == 0) | (F.col("price_pct_raw") == 0) \
        | F.col("growth_raw").isNull() | F.col("vol_pct_raw").isNull() | F.col("adj_raw").isNull()
    return g.select(
        "clinic_id", "service_code", "price_before", "price_after",
        F.round("growth_raw", 1).cast("decimal(10,1)").alias("clinic_growth"),
        F.round("diff_raw", 1).cast("decimal(10,1)").alias("adjusted_change"),
        F.round("adj_raw", 3).cast("decimal(12,3)").alias("adjusted_elasticity"),
        F.when(unknown, "unknown").otherwise(_label(F.abs("adj_raw"))).alias("adjusted_label"),
        "confidence", "measured_days", "elasticity_label", "change_date", "adj_raw",
    )


def reconstruct_visits(ledger: DataFrame, gap: int = 3) -> DataFrame:
    """``number_visits`` with the day and the number of each visit joined to one ``visit_key``."""
    return number_visits(ledger, gap).select(
        "id", "clinic_id", "txn_date", "service_code",
        F.concat(F.col("txn_date").cast("string"), F.lit("_v"), F.col("visit").cast("string")).alias("visit_key"),
    )


def record_number(txn_id: str):
    """The digits of a record's name as a number. Names are mostly a letter and digits, which a cast reads faster than a pattern."""
    plain = F.ltrim(F.col(txn_id), F.lit("R")).try_cast("bigint")
    return F.when(plain >= 0, plain).otherwise(F.regexp_replace(txn_id, "[^0-9]", "").try_cast("bigint"))


def number_visits(ledger: DataFrame, gap: int = 3) -> DataFrame:
    """Paid lines with the number of their ``visit`` on that day: a jump of record numbers above ``gap`` starts a visit.

    A day's record numbers are cut into ranges of 64, each held as the bits of one
    number. A number starts a visit if none of the ``gap`` bits before it is set,
    and a window over the ranges of a day carries the last number and the count of
    visits across their borders. Lines only look up their range and count its bits,
    so a day with very many lines spreads over many tasks and a line costs the same
    on busy days. Lines whose record number has no digits belong to the first visit
    of the day.
    """
    p = ledger.where(F.col("amount") > 0).select(
        "id", "clinic_id", "txn_date", "service_code", record_number("txn_id").alias("n"))
    p = p.withColumn("part", F.shiftright("n", 6))
    part = ["part", "txn_date", "clinic_id"]  # sorts are fast when the first column tells most rows apart
    ranges = p.where(F.col("n").isNotNull()).groupBy(*part).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(n & 63 as int))")).alias("bits"), F.min("n").alias("first_n"), F.max("n").alias("last_n"))
    day = Window.partitionBy("clinic_id", "txn_date").orderBy("part")
    near = reduce(lambda a, k: a.bitwiseOR(F.shiftleft("bits", k)), range(1, min(gap, 63) + 1), F.lit(0).cast("bigint"))
    # The first number of a range has its neighbour in an earlier range; the first of the day starts no further visit.
    first = F.expr("shiftleft(1L, cast(first_n & 63 as int))")
    apart = F.coalesce(F.col("first_n") - F.lag("last_n").over(day) > gap, F.lit(False))
    starts = F.col("bits").bitwiseAND(F.bitwise_not(near))
    ranges = ranges.select(*part, F.when(apart, starts).otherwise(starts.bitwiseAND(F.bitwise_not(first))).alias("starts"))
    earlier = F.sum(F.bit_count("starts")).over(day.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    up_to_n = F.expr("shiftrightunsigned(-1L, cast(63 - (n & 63) as int))")
    seq = F.coalesce(F.col("earlier") + F.bit_count(F.col("starts").bitwiseAND(up_to_n)), F.lit(0))
    return p.join(ranges, part, "left").select("id", "clinic_id", "txn_date", "service_code", seq.alias("visit"))


def _visits_by_size(lines: DataFrame, visit: str) -> DataFrame:
    """Per service: its visits, those of two lines or fewer, its lines, and the sum of their visits' sizes.

    Visits are sized and reduced to a row per service before services are
    grouped, so no task holds the lines of a whole visit.
    """
    per = lines.groupBy("clinic_id", visit, "service_code").agg(F.count(F.lit(1)).alias("k"))
    sizes = per.groupBy("clinic_id", visit).agg(F.sum("k").alias("size"))
    return per.join(sizes, ["clinic_id", visit]).groupBy("clinic_id", "service_code").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("size") <= 2).alias("standalone_visits"),
        F.sum(F.col("k") * F.col("size")).alias("sizes"), F.sum("k").alias("lines"))


def shoppability(visit_lines: DataFrame, min_visits: int = 5) -> DataFrame:
    """How often a service is bought (nearly) alone, over inferred visits."""
    per = _visits_by_size(visit_lines, "visit_key").where(F.col("visits") >= min_visits)
    rate = F.round(F.col("standalone_visits").cast("decimal(20,0)") / F.col("visits"), 3)
    return per.select(
        "clinic_id", "service_code", "visits", "standalone_visits",
        rate.cast("decimal(6,3)").alias("standalone_rate"),
        F.when(rate >= 0.5, "shoppable").when(rate >= 0.25, "moderate").otherwise("blind").alias("label"),
        F.round(F.col("sizes") / F.col("lines"), 1).cast("decimal(10,1)").alias("avg_visit_size"),
    )


def shoppability_by_invoice(ledger: DataFrame, min_invoices: int = 5) -> DataFrame:
    """How often a service is bought (nearly) alone, with visits taken as invoices of paid lines."""
    per = _visits_by_size(ledger.where(F.col("amount") > 0), "txn_id").where(F.col("visits") >= min_invoices)
    alone, every = F.col("standalone_visits"), F.col("visits")
    return per.select(
        "clinic_id", "service_code", every.alias("invoices"), alone.alias("standalone_invoices"),
        F.round(alone.cast("decimal(18,0)") / every.cast("decimal(18,0)"), 3).cast("decimal(6,3)").alias("standalone_rate"),
        F.when(2 * alone >= every, "shoppable").when(4 * alone >= every, "moderate").otherwise("blind").alias("label"),
        F.round(F.col("sizes").cast("decimal(18,0)") / F.col("lines").cast("decimal(18,0)"), 1).cast("decimal(10,1)").alias("avg_invoice_size"))


def visit_baskets(visit_lines: DataFrame, visit=("visit_key",)) -> DataFrame:
    """One row per visit with its distinct services, each with its number of lines ``k``; ``visit`` names a visit's columns in its clinic.

    Lines are counted per service first, so a basket is never longer than the
    clinic's list of services, whatever the visit's line count. Lines are dealt
    out by visit once, for the counts and for the baskets.
    """
    keys = [*visit, "clinic_id"]
    per = visit_lines.select(*keys, "service_code").repartition(*keys).groupBy(*keys, "service_code").agg(F.count(F.lit(1)).alias("k"))
    return per.groupBy(*keys).agg(F.collect_list(F.struct("service_code", "k")).alias("services"))


def co_purchase_pairs(visit_lines: DataFrame) -> DataFrame:
    """Pairs of different services in one visit, weighted by line pairs."""
    return pairs_in_baskets(visit_baskets(visit_lines))


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """``co_purchase_pairs`` from ``visit_baskets``: a basket gives one row per pair of services, without a join."""
    known = baskets.where(~any_null(*(c for c in baskets.columns if c != "services")) & (F.size("services") > 1))
    pairs = known.select("clinic_id", "services", F.explode("services").alias("a")).select(
        "clinic_id", "a", F.explode("services").alias("b")).where(F.col("a.service_code") < F.col("b.service_code"))
    return pairs.groupBy(
        "clinic_id", F.col("a.service_code").alias("service_a"), F.col("b.service_code").alias("service_b"),
    ).agg(
        F.sum(F.col("a.k") * F.col("b.k")).alias("pair_count"),
        F.count(F.lit(1)).alias("visits"),  # there is one row for each pair and visit
    )


def top_co_purchased(pairs: DataFrame, k: int = 5) -> DataFrame:
    both = pairs.select("clinic_id", F.col("service_a").alias("service_code"),
                        F.col("service_b").alias("partner"), "pair_count").unionByName(
        pairs.select("clinic_id", F.col("service_b").alias("service_code"),
                     F.col("service_a").alias("partner"), "pair_count"))
    w = Window.partitionBy("clinic_id", "service_code").orderBy(F.col("pair_count").desc(), "partner")
    top = both.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    g = top.groupBy("clinic_id", "service_code").agg(F.array_sort(F.collect_list(F.struct("r", "partner"))).alias("p"))
    return g.select(
        "clinic_id", "service_code",
        F.array_join(F.transform("p", lambda s: s["partner"]), ",").alias("top_partners"),
        F.size("p").cast("int").alias("partner_count"),
    )


def basket_depth(visit_lines: DataFrame) -> DataFrame:
    return depth_of_baskets(visit_baskets(visit_lines))


def depth_of_baskets(baskets: DataFrame) -> DataFrame:
    vs = baskets.select("clinic_id", F.size("services").alias("items"), F.explode("services.service_code").alias("service_code"))
    per = vs.groupBy("clinic_id", "service_code").agg(
        (F.sum("items").cast("decimal(18,0)") / F.count(F.lit(1)).cast("decimal(12,0)")).alias("m"))
    return per.select(
        "clinic_id", "service_code",
        F.round("m", 1).cast("decimal(10,1)").alias("avg_items"),
        F.round(F.col("m") - 1, 1).cast("decimal(10,1)").alias("co_purchase_rate"),
        F.round("m", 2).cast("decimal(10,2)").alias("downstream_multiplier"),
    )


def service_trends(ledger: DataFrame) -> DataFrame:
    hp = clinic_horizon(ledger, paid_only=True)
    h = clinic_horizon(ledger)
    p = ledger.where(F.col("amount") > 0).join(hp, "clinic_id").join(h, "clinic_id")
    d = F.col("txn_date")
    aggs = []
    for n in (90, 30):
        aggs += [
            F.sum(F.when(d >= F.date_sub("hp", n), F.col("amount"))).alias(f"r{n}"),
            F.sum(F.when((d >= F.date_sub("hp", 2 * n)) & (d < F.date_sub("hp", n)), F.col("amount"))).alias(f"p{n}"),
        ]
    aggs += [
        F.count_if(d >= F.date_sub("h", 90)).alias("vr"),
        F.count_if((d >= F.date_sub("h", 180)) & (d < F.date_sub("h", 90))).alias("vp"),
    ]
    g = p.groupBy("clinic_id", "service_code").agg(*aggs)

    def trend(r, q):
        rr = F.coalesce(F.col(r), F.lit(0))
        return F.when(F.col(q) > 0, F.round((rr - F.col(q)) / F.col(q) * 100, 1)).cast("decimal(10,1)")

    return g.select(
        "clinic_id", "service_code",
        trend("r90", "p90").alias("rev_trend_90"),
        trend("r30", "p30").alias("rev_trend_30"),
        F.when((F.col("vr") > 0) & (F.col("vp") > 0),
               F.round((F.col("vr") - F.col("vp")).cast("decimal(20,0)") / F.col("vp") * 100, 1))
        .cast("decimal(10,1)").alias("vol_trend_90"),
    )


def service_seasonality(ledger: DataFrame) -> DataFrame:
    m = ledger.where(F.col("amount") > 0).groupBy("clinic_id", "service_code", F.month("txn_date").alias("mo")).agg(
        F.count(F.lit(1)).alias("c"))
    g = m.groupBy("clinic_id", "service_code").agg(
        F.max(F.struct(F.col("c"), (-F.col("mo")).alias("neg"))).alias("pk"),
        F.min(F.struct("c", "mo")).alias("lo"),
        F.stddev_samp("c").alias("sd"),
        F.avg("c").alias("mean"),
        F.count(F.lit(1)).alias("months"),
    )
    return g.select(
        "clinic_id", "service_code",
        (-F.col("pk.neg")).cast("int").alias("peak_month"),
        F.col("lo.mo").cast("int").alias("low_month"),
        F.when(F.col("months") > 1, F.round(F.col("sd") / F.col("mean"), 3)).cast("decimal(10,3)").alias("volatility"),
    )


def repricing_cadence(history: DataFrame) -> DataFrame:
    g = history.groupBy("clinic_id", "service_code").agg(
        F.count(F.lit(1)).alias("runs"), F.min("first_seen").alias("a"), F.max("last_seen").alias("b"))
    span = F.datediff("b", "a").cast("decimal(20,6)")
    return g.select(
        "clinic_id", "service_code", "runs",
        F.when(F.col("runs") >= 2, F.round(span / 365 / F.col("runs"), 2)).cast("decimal(10,2)").alias("cadence_years"),
    )


def peer_price_gap(price_list: DataFrame) -> DataFrame:
    """Gap of each price against the median of the other services in its category.

    The leave-one-out median needs only the two or three middle prices of the
    sorted category, so each category contributes a small map of those, joined
    back to its rows; there is no self-join of a category with itself.
    """
    p = price_list.where(F.col("current_price") > 0).select("clinic_id", "service_code", "category", "current_price")
    cat = p.where(F.col("category").isNotNull())
    w = Window.partitionBy("clinic_id", "category").orderBy("current_price", "service_code")
    ranked = cat.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "cnt", F.count(F.lit(1)).over(Window.partitionBy("clinic_id", "category")))
    half = F.floor(F.col("cnt") / 2)
    mids = ranked.where((F.col("pos") >= half - 1) & (F.col("pos") <= half + 1)).groupBy("clinic_id", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "current_price"))).alias("mid"))
    r = ranked.join(mids, ["clinic_id", "category"])
    m = F.col("cnt") - 1

    def peer(i):
        return F.element_at("mid", F.when(i >= F.col("pos"), i + 1).otherwise(i).cast("int"))

    odd = peer(F.floor((m - 1) / 2))
    even = (peer(m / 2 - 1) + peer(m / 2)) / 2
    med = F.when(m <= 0, F.lit(None)).when(m % 2 == 1, odd).otherwise(even)
    r = r.withColumn("peer_median", med.cast("decimal(12,4)"))
    r = r.withColumn("gap_pct", F.round((F.col("current_price") - F.col("peer_median")) / F.col("peer_median") * 100, 1)
                     .cast("decimal(10,1)"))
    keyed = r.select("clinic_id", "service_code", "peer_median", "gap_pct")
    return p.join(keyed, ["clinic_id", "service_code"], "left").select(
        "clinic_id", "service_code", "category", "current_price", "peer_median", "gap_pct")


def service_metrics(price_list, top, depth, trends, season, cadence, gap) -> DataFrame:
    base = price_list.where(F.col("current_price") > 0).select("clinic_id", "service_code")
    k = ["clinic_id", "service_code"]
    out = (
        base.join(top.select(*k, "top_partners"), k, "left")
        .join(depth, k, "left")
        .join(trends.select(*k, "rev_trend_90", "rev_trend_30"), k, "left")
        .join(season, k, "left")
        .join(cadence, k, "left")
        .join(gap.select(*k, "gap_pct"), k, "left")
    )
    return out.select(
        *k, "top_partners", "avg_items", "co_purchase_rate", "downstream_multiplier", "rev_trend_90", "rev_trend_30",
        "peak_month", "low_month", "volatility", "runs", "cadence_years", "gap_pct",
        F.lit(None).cast("decimal(10,3)").alias("new_client_ratio"),
        F.lit(None).cast("int").alias("repeat_interval_days"),
    )


def basket_guardrail(tests: DataFrame, ledger: DataFrame, window_days: int = 30) -> DataFrame:
    """Mean basket size around each running test's start; a fall over 15% asks for review."""
    run = tests.where(F.col("status") == "running").select("id", "clinic_id", "service_code", "start_date")
    basket = ["clinic_id", "txn_date", "txn_id"]
    tested = run.select("clinic_id", "service_code").distinct()
    holding = ledger.select(*basket, "service_code").join(tested, ["clinic_id", "service_code"], "left_semi").distinct()
    # Only baskets with a tested service are sized.
    baskets = ledger.join(holding.select(*basket), basket, "left_semi").groupBy(*basket).agg(F.countDistinct("service_code").alias("size"))
    t = run.alias("t")
    hb = holding.alias("h")
    j = t.join(hb, (F.col("t.clinic_id") == F.col("h.clinic_id")) & (F.col("t.service_code") == F.col("h.service_code"))
               & (F.col("h.txn_date") >= F.date_sub(F.col("t.start_date"), window_days)), "left")
    j = j.join(baskets.alias("b"), (F.col("h.clinic_id") == F.col("b.clinic_id"))
               & (F.col("h.txn_date") == F.col("b.txn_date")) & (F.col("h.txn_id") == F.col("b.txn_id")), "left")
    before = F.col("h.txn_date") < F.col("t.start_date")
    # Sums and counts of sizes stay integers; means are rounded from exact quotients.
    g = j.groupBy("t.id", "t.clinic_id", "t.service_code").agg(
        F.sum(F.when(before, F.col("b.size"))).cast("decimal(38,0)").alias("sb"),
        F.count(F.when(before, F.col("b.size"))).cast("decimal(38,0)").alias("kb"),
        F.sum(F.when(~before, F.col("b.size"))).cast("decimal(38,0)").alias("sa"),
        F.count(F.when(~before, F.col("b.size"))).cast("decimal(38,0)").alias("ka"),
    )
    g = g.select(
        "id", "clinic_id", "service_code",
        F.when(F.col("kb") == 0, F.lit(1)).otherwise(F.col("sb")).cast("decimal(38,0)").alias("sb"),
        F.when(F.col("kb") == 0, F.lit(1)).otherwise(F.col("kb")).cast("decimal(38,0)").alias("kb"),
        F.when(F.col("ka") == 0, F.lit(1)).otherwise(F.col("sa")).cast("decimal(38,0)").alias("sa"),
        F.when(F.col("ka") == 0, F.lit(1)).otherwise(F.col("ka")).cast("decimal(38,0)").alias("ka"),
    )
    # Change in tenths of a percent, rounded half away from zero: (sa/ka - sb/kb) / (sb/kb) * 1000.
    tenths = F.expr("(CASE WHEN sa * kb < sb * ka THEN -1 ELSE 1 END) * ((2 * abs((sa * kb - sb * ka) * 1000) + sb * ka) div (2 * sb * ka))")
    return g.select(
        "id", "clinic_id", "service_code",
        (F.expr("(200 * sb + kb) div (2 * kb)").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("before_size"),
        (F.expr("(200 * sa + ka) div (2 * ka)").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("after_size"),
        (tenths / 10).cast("decimal(10,1)").alias("change_pct"),
        (F.col("sa") * F.col("kb") * 100 < F.col("sb") * F.col("ka") * 85).alias("needs_review"),
    )
