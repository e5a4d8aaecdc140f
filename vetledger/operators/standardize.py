"""Raw exports to standard tables.

Every function takes all clinics at once; every group, window and join is keyed
by ``clinic_id`` first, so the work spreads over the cluster by clinic and a
finer key (a record, a client, a visit) and never collects a clinic into one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (
    any_null,
    as_date,
    blank_to_null,
    is_blank,
    not_blank,
    parse_date,
    utc_date,
)
from ..functions.lookups import province_code, service_category, species_group

RAW_KEY = ("clinic_id", "record_num", "code", "service_date")

LEDGER_COLUMNS = (
    "clinic_id", "id", "txn_date", "txn_id", "line_num", "service_code", "description", "quantity", "amount",
    "service_type",
)


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per key by ``order``; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lowest_id_per_key(df: DataFrame, keys, copies: str | None = None) -> DataFrame:
    """Keep the row with the lowest ``id`` per key, as one aggregate; ``copies`` names a column for the key's number of rows.

    The whole row rides in a struct led by ``id``, so ``min`` picks the first
    arrival. The aggregate is combined map-side: repeated copies of one key
    collapse inside each task before the shuffle, so a key copied a great many
    times never lands whole in one task the way a ranking window would.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != "id"]
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    picked = df.groupBy(*keys).agg(F.min(F.struct("id", *rest)).alias("_first"), *counted)
    return picked.select(*[F.col(k) for k in keys], *[F.col("_first").getField(c).alias(c) for c in ["id", *rest]],
                         *([copies] if copies else [])).select(*df.columns, *([copies] if copies else []))


# Width of the id ranges that number the lines of one record independently.
LINE_RANGE_WIDTH = 1 << 16


def number_lines(df: DataFrame, keys, range_width: int = LINE_RANGE_WIDTH) -> DataFrame:
    """Adds ``line_num``: the 1-based position of each row by ``id`` within ``keys``.

    Equal to ``row_number()`` over ``keys`` ordered by id, but a key holding a
    large share of all rows is not numbered in one task: rows are cut into id
    ranges, each (key, range) numbers its rows locally, and a running sum over
    the per-range counts, which has one row per (key, range), gives each range
    its offset.
    """
    # In a struct null equals null, so the rows stay where the window put them when the offsets are joined.
    part = F.struct(*keys, F.floor(F.col("id") / F.lit(range_width)).alias("_bucket"))
    f = df.withColumn("_part", part)
    f = f.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy("id")))
    counts = f.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[F.col("_part").getField(k) for k in keys]).orderBy(
        F.col("_part._bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return f.join(offsets, "_part").withColumn("line_num", (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset")


# ---------------------------------------------------------------- landing

# What ``land_raw_exports`` adds on request: the record and the service of a line, as the ledger names them.
LINE_KEY = ("record_key", "service_key")


def land_raw_exports(raw: DataFrame, key=RAW_KEY, keep_line_key: bool = False) -> DataFrame:
    """First arrival (lowest id) of every raw line key, columns unchanged.

    Rows with a null key column match nothing; they are kept once per id, so an
    exact replay of a row (same id) still lands once.

    Lines are dealt out by their key before they are compared, so tasks sort
    shares of the table that fit in memory, however large the files are. With
    ``keep_line_key`` the trimmed record number and code are added as ``LINE_KEY``,
    and lines are dealt out by them: standardizing the result and removing its
    repeated lines then moves no line again.
    """
    df = raw.withColumn("_null_key", F.when(any_null(*key), F.col("id")))
    group = [*(k for k in key if k != "clinic_id"), "clinic_id", "_null_key"]  # sorts are fast when the first column tells most rows apart
    if not keep_line_key:
        return lowest_id_per_key(df.repartition(*group), group).drop("_null_key")
    # Rows without a record number never reach the ledger; each gets its own key.
    record_key = F.coalesce(F.trim("record_num"), F.concat(F.lit("\u0000"), F.col("id").cast("string")))
    df = df.withColumn("record_key", record_key).withColumn("service_key", F.trim("code"))
    return lowest_id_per_key(df.repartition("clinic_id", *LINE_KEY), [*group, *LINE_KEY]).drop("_null_key")


def backfill_range(source: DataFrame, target: DataFrame, start, end, key=RAW_KEY) -> DataFrame:
    """Source rows dated in ``[start, end)`` whose id and raw key are not yet in ``target``.

    Null key columns never compare equal, so such rows are known by their id
    alone; the output has one row per id. Appending the result to ``target`` makes a
    second run return nothing.
    """
    d = parse_date("service_date")
    src = source.where((d >= as_date(start)) & (d < as_date(end)))
    tgt = target.select(*key).where(~any_null(*key)).distinct()
    cond = [src[k] == tgt[k] for k in key]
    loaded = target.select(F.col("id").alias("loaded_id"))
    out = src.join(tgt, cond, "left_anti").join(loaded, F.col("id") == F.col("loaded_id"), "left_anti")
    return out.dropDuplicates(["id"])


# ---------------------------------------------------------------- transactions

def _txn_reject_kind(df: DataFrame):
    code_blank = is_blank("code")
    return (
        F.when(code_blank, F.lit("null_field"))
        .when(F.col("record_num").isNull() | oversized(), F.lit("exception"))
    )


def oversized():
    """Does an amount or quantity not fit the ledger? Such lines are rejected."""
    fits = lambda c: F.col(c).isNull() | F.col(c).try_cast("decimal(10,2)").isNotNull()
    return ~(fits("amount") & fits("quantity"))


def standard_lines(landed: DataFrame) -> DataFrame:
    """Ledger rows without line numbers from landed raw lines (rows with a blank code or no record go to rejects).

    Keeps ``record_key`` (the trimmed record number) next to the ledger columns for de-duplication, and the load time.
    """
    if "record_key" not in landed.columns:
        landed = landed.withColumn("record_key", F.trim("record_num")).withColumn("service_key", F.trim("code"))
    good = landed.where(not_blank("code") & F.col("record_num").isNotNull() & ~oversized())
    return good.select(
        "clinic_id",
        "id",
        "record_key",
        F.coalesce(parse_date("service_date"), utc_date("created_at")).alias("txn_date"),
        F.concat(F.lit("R"), F.col("record_key")).alias("txn_id"),
        F.col("service_key").alias("service_code"),
        F.coalesce(F.trim("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("quantity"), F.lit(1)).try_cast("decimal(10,2)").alias("quantity"),
        F.coalesce(F.col("amount"), F.lit(0)).try_cast("decimal(10,2)").alias("amount"),
        service_category("service_type").alias("service_type"),
        "created_at",
    )


def std_transactions(landed: DataFrame) -> DataFrame:
    """``standard_lines`` with line numbers: ``LEDGER_COLUMNS`` and ``record_key``.

    Line numbers come from ``number_lines``, so a record with a great many lines is
    numbered over many tasks.
    """
    return number_lines(standard_lines(landed), ["clinic_id", "record_key"]).select(*LEDGER_COLUMNS, "record_key")


def count_repeats(txn: DataFrame) -> DataFrame:
    """One line per (txn_id, code, amount, quantity, date), that of the lowest id, with its number of ``copies``."""
    rec = "record_key" if "record_key" in txn.columns else "txn_id"
    return lowest_id_per_key(txn, [rec, "service_code", "clinic_id", "amount", "quantity", "txn_date"], "copies")


def dedup_transactions(txn: DataFrame):
    """Drop repeated lines, keeping the lowest id per (txn_id, code, amount, quantity, date).

    Returns ``(kept_lines, report)``; the report has before and after counts per clinic.
    """
    kept = count_repeats(txn).drop("copies")
    before = txn.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("lines_before"))
    after = kept.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("lines_after"))
    report = before.join(after, "clinic_id", "left").select(
        "clinic_id",
        "lines_before",
        F.coalesce("lines_after", F.lit(0)).cast("bigint").alias("lines_after"),
        (F.col("lines_before") - F.coalesce("lines_after", F.lit(0))).cast("bigint").alias("removed"),
    )
    return kept, report


# Known import dumps: (clinic or None for every clinic, first day, day after the last).
DEFAULT_PURGE_RANGES = ((None, "2019-02-01", "2019-03-01"),)


def _in_ranges(ranges) -> F.Column:
    conds = []
    for clinic, start, end in ranges:
        c = (F.col("txn_date") >= as_date(start)) & (F.col("txn_date") < as_date(end))
        if clinic is not None:
            c = c & (F.col("clinic_id") == F.lit(clinic))
        conds.append(c)
    if not conds:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def purge_date_ranges(txn: DataFrame, ranges=DEFAULT_PURGE_RANGES):
    """Remove lines dated in known dump ranges; returns ``(remaining_lines, report)``.

    The ranges are a short parameter list, so they become one filter that the
    Parquet scan can use, not a join.
    """
    hit = _in_ranges(ranges)
    report = txn.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("lines_before"),
        F.count_if(hit).alias("lines_removed"),
    ).select(
        "clinic_id", "lines_before", "lines_removed",
        (F.col("lines_before") - F.col("lines_removed")).alias("lines_after"),
    )
    return txn.where(~hit), report


def resolve_service_names(ledger: DataFrame) -> DataFrame:
    """Most frequent non-blank description of each service's paid lines; lowest text on a tie."""
    named = (
        ledger.where((F.col("amount") > 0) & not_blank("description"))
        .groupBy("clinic_id", "service_code", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = first_per_key(named, ["clinic_id", "service_code"], [F.col("n").desc(), F.col("description")])
    services = ledger.select("clinic_id", "service_code").distinct()
    return services.join(best.select("clinic_id", "service_code", F.col("description").alias("name")),
                          ["clinic_id", "service_code"], "left")


def missing_transactions(landed: DataFrame, std: DataFrame, year: int) -> DataFrame:
    """Raw lines of ``year`` with no standard row on (clinic, date, txn_id, code)."""
    d = parse_date("service_date")
    src = landed.where(not_blank("code")).select(
        "id", "clinic_id", d.alias("txn_date"),
        F.concat(F.lit("R"), F.trim("record_num")).alias("txn_id"),
        F.trim("code").alias("service_code"),
    ).where((F.col("txn_date") >= as_date(_dt.date(year, 1, 1))) & (F.col("txn_date") < as_date(_dt.date(year + 1, 1, 1))))
    keys = ["clinic_id", "txn_date", "txn_id", "service_code"]
    return src.join(std.select(*keys), keys, "left_anti").select("id", "clinic_id", "txn_date", "txn_id", "service_code")


# ---------------------------------------------------------------- catalog

def catalog_items(items: DataFrame) -> DataFrame:
    """One row per trimmed item code: its costliest row (null cost first), as one aggregate."""
    order = (F.col("unit_cost").isNotNull().alias("has_cost"), (-F.col("unit_cost")).alias("cheapness"), "id")
    win = items.withColumn("code", F.trim("code")).where(F.length("code") > 0).groupBy("clinic_id", "code").agg(
        F.min(F.struct(*order, "name", "unit_cost", "service_code")).alias("first"))
    return win.select(
        "clinic_id", "code",
        F.coalesce(blank_to_null("first.name"), F.col("code")).alias("name"),
        F.round("first.unit_cost", 2).cast("decimal(10,2)").alias("cost"),
        F.trim("first.service_code").alias("svc"),
    )


def std_service_catalog(items: DataFrame, std_txn: DataFrame) -> DataFrame:
    """One catalog row per trimmed item code, with the category and mean price of its billed lines."""
    return with_billed_figures(catalog_items(items), std_txn)


def with_billed_figures(base: DataFrame, std_txn: DataFrame) -> DataFrame:
    """The catalog's items with the category and mean price of their billed lines.

    A line from ``count_repeats`` counts as often as it was billed.
    """
    copies = F.col("copies") if "copies" in std_txn.columns else F.lit(1).cast("bigint")
    types = std_txn.groupBy("clinic_id", "service_code", "service_type").agg(
        F.min("id").alias("id"), F.sum(F.col("amount") * copies).alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), copies)).alias("lines"))
    mean = (F.sum("amount").cast("decimal(20,2)") / F.sum("lines").cast("decimal(20,0)")).cast("decimal(14,6)")
    billed = types.groupBy("clinic_id", "service_code").agg(
        F.min_by("service_type", "id").alias("category"), F.round(mean, 2).cast("decimal(10,2)").alias("price"))
    first_type = billed.select("clinic_id", F.col("service_code").alias("svc"), "category")
    prices = billed.select("clinic_id", F.col("service_code").alias("code"), "price")
    return (
        base.join(first_type, ["clinic_id", "svc"], "left")
        .join(prices, ["clinic_id", "code"], "left")
        .select(
            "clinic_id", "code", "name",
            F.coalesce("category", F.lit("other")).alias("category"),
            "price", "cost", F.lit(True).alias("active"),
        )
    )


# ---------------------------------------------------------------- entities

def std_visits(raw: DataFrame) -> DataFrame:
    d = parse_date("visit_date")
    good = raw.where(F.col("record_num").isNotNull() & d.isNotNull())
    out = good.select(
        "clinic_id", "id",
        F.concat(F.lit("V"), F.trim("record_num")).alias("visit_id"),
        d.alias("visit_date"),
        F.when(not_blank("ref_id"), F.concat(F.lit("C"), F.trim("ref_id"))).alias("client_id"),
        F.when(not_blank("type_code"), F.concat(F.lit("A"), F.trim("type_code"))).alias("patient_id"),
        blank_to_null("doctor").alias("doctor"),
    )
    return lowest_id_per_key(out, ["clinic_id", "visit_id"]).drop("id")


def _merge_fields(df: DataFrame, key, overwrite: dict, keep_first: dict) -> DataFrame:
    """Apply a record's re-exports in id order: the first row sets every field, and a later row
    overwrites a field when its value passes that field's test."""
    aggs = []
    for name, (value, accept) in overwrite.items():
        aggs.append(
            F.coalesce(
                F.max_by(value, F.when(accept, F.col("id"))),
                F.min_by(value, F.col("id")),
            ).alias(name)
        )
    for name, value in keep_first.items():
        aggs.append(F.min_by(value, F.col("id")).alias(name))
    return df.groupBy(*key).agg(*aggs)


def std_clients(raw: DataFrame, as_of="2025-07-01") -> DataFrame:
    df = raw.where(F.col("record_num").isNotNull()).withColumn(
        "client_id", F.concat(F.lit("C"), F.trim("record_num"))
    ).withColumn("phone_any", F.coalesce("phone", "phone2"))
    merged = _merge_fields(
        df,
        ["clinic_id", "client_id"],
        {
            "first_name": (F.trim("first_name"), not_blank("first_name")),
            "last_name": (F.trim("last_name"), not_blank("last_name")),
            "city": (F.trim("city"), not_blank("city")),
            "province": (province_code("province"), not_blank("province")),
            "phone": (F.col("phone_any"), not_blank("phone_any")),
        },
        {"postal_code": F.col("postal_code")},
    )
    return merged.select(
        "clinic_id", "client_id", "first_name", "last_name", "city", "province", "postal_code", "phone",
        as_date(as_of).alias("first_visit"),
    )


def std_patients(raw: DataFrame) -> DataFrame:
    df = raw.where(F.col("record_num").isNotNull()).withColumn(
        "patient_id", F.concat(F.lit("A"), F.trim("record_num"))
    )
    merged = _merge_fields(
        df,
        ["clinic_id", "patient_id"],
        {
            "name": (F.col("name"), not_blank("name")),
            "species": (species_group("species"), not_blank("species")),
            "breed": (F.col("breed"), not_blank("breed")),
            "weight": (F.col("weight").cast("decimal(10,2)"), F.col("weight").isNotNull()),
        },
        {"client_id": F.when(F.col("client_record_num").isNotNull(),
                             F.concat(F.lit("C"), F.trim("client_record_num")))},
    )
    return merged.select("clinic_id", "patient_id", "client_id", "name", "species", "breed", "weight")


def std_appointments(raw: DataFrame) -> DataFrame:
    d = parse_date("appt_date")
    good = raw.where(F.col("record_num").isNotNull() & d.isNotNull()).select(
        "clinic_id", "id",
        F.concat(F.lit("AP"), F.trim("record_num")).alias("appointment_id"),
        d.alias("appointment_date"),
        blank_to_null("doctor").alias("doctor"),
        blank_to_null("reason").alias("reason"),
        F.lit("completed").alias("status"),
    )
    return lowest_id_per_key(good, ["clinic_id", "appointment_id"]).drop("id")


def std_vaccines(raw: DataFrame) -> DataFrame:
    d = parse_date("vaccine_date")
    return raw.where(F.col("record_num").isNotNull() & d.isNotNull()).select(
        "id", "clinic_id",
        F.concat(F.lit("A"), F.trim("record_num")).alias("patient_id"),
        d.alias("vaccine_date"),
        blank_to_null("manufacturer").alias("vaccine_name"),
        blank_to_null("doctor").alias("doctor"),
    )


# ---------------------------------------------------------------- rejects

_DATE_COLUMNS = {"raw_visits": "visit_date", "raw_appointments": "appt_date", "raw_vaccines": "vaccine_date"}


def _rejects(df: DataFrame, table: str, kind, severity) -> DataFrame:
    return df.select(
        F.lit(table).alias("source_table"),
        F.col("id").alias("row_id"),
        "clinic_id",
        kind.alias("error_type"),
        severity.alias("severity"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"),
    ).where(F.col("error_type").isNotNull())


def entity_rejects(raw: DataFrame, table: str) -> DataFrame:
    """Rows of an export other than billed lines that have no record number or no readable date."""
    kind = F.when(F.col("record_num").isNull(), F.lit("exception"))
    if table in _DATE_COLUMNS:
        kind = kind.when(parse_date(_DATE_COLUMNS[table]).isNull(), F.lit("bad_date"))
    return _rejects(raw, table, kind, F.lit("warning"))


def reject_rows(landed: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Rows that fail standardization, one per raw row, with the row as JSON."""
    kind = _txn_reject_kind(landed)
    lines = _rejects(landed, "raw_services", kind, F.when(kind == "exception", F.lit("critical")).otherwise(F.lit("warning")))
    return reduce(DataFrame.unionByName, [entity_rejects(df, table) for table, df in others.items()], lines)


# ---------------------------------------------------------------- tenants

def tenant_scope(ledger: DataFrame, clinic_setup: DataFrame, roles=None) -> DataFrame:
    """Ledger totals of every clinic a user belongs to through an accepted membership.

    Totals are aggregated per clinic before the join, so the ledger is scanned
    once however many users share a clinic.
    """
    m = clinic_setup.select("clinic_id", F.explode("members").alias("m")).select(
        "clinic_id", F.col("m.user_id").alias("user_id"), F.col("m.role").alias("role"),
        F.col("m.accepted_at").alias("accepted_at"),
    )
    ok = F.col("accepted_at").isNotNull()
    if roles:
        ok = ok & F.lower("role").isin([r.lower() for r in roles])
    members = m.groupBy("user_id", "clinic_id").agg(F.max(ok.cast("int")).alias("ok")).where("ok = 1")
    totals = ledger.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )
    return members.join(totals, "clinic_id", "left").select(
        "user_id", "clinic_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


# ---------------------------------------------------------------- incremental loads

def high_water_marks(run_log: DataFrame) -> DataFrame:
    """Latest end time of a successful run per clinic."""
    return run_log.where(F.col("status") == "success").groupBy("clinic_id").agg(F.max("ended_at").alias("mark"))


def incremental_load(landed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Standardize only lines that arrived after each clinic's high-water mark.

    Line numbers continue from the lines of the same record that were loaded
    before the mark, so the union of earlier loads and this one equals a full
    standardization.
    """
    marks = high_water_marks(run_log)
    rows = landed.join(marks, "clinic_id", "left").withColumn(
        "is_new", F.col("mark").isNull() | (F.col("created_at") > F.col("mark")))
    good = rows.where(not_blank("code") & F.col("record_num").isNotNull() & ~oversized()).withColumn(
        "txn_id", F.concat(F.lit("R"), F.trim("record_num")))
    w_old = Window.partitionBy("clinic_id", "txn_id")
    w_new = Window.partitionBy("clinic_id", "txn_id", "is_new").orderBy("id")
    good = good.withColumn("old_lines", F.sum(F.when(~F.col("is_new"), 1).otherwise(0)).over(w_old))
    new = good.where("is_new").withColumn("line_num", (F.col("old_lines") + F.row_number().over(w_new)).cast("int"))
    return new.select(
        "clinic_id", "id",
        F.coalesce(parse_date("service_date"), utc_date("created_at")).alias("txn_date"),
        "txn_id", "line_num",
        F.trim("code").alias("service_code"),
        F.coalesce(F.col("amount"), F.lit(0)).try_cast("decimal(10,2)").alias("amount"),
        F.coalesce(F.col("quantity"), F.lit(1)).try_cast("decimal(10,2)").alias("quantity"),
    )


# ---------------------------------------------------------------- run log

ENTITY_SOURCES = (
    ("transactions", "raw_services"),
    ("services", "raw_items"),
    ("visits", "raw_visits"),
    ("clients", "raw_clients"),
    ("patients", "raw_animals"),
    ("appointments", "raw_appointments"),
    ("vaccines", "raw_vaccines"),
)


def run_log(read: dict[str, DataFrame], written: dict[str, DataFrame], rejects: DataFrame) -> DataFrame:
    """One row per (clinic, entity): rows read, written and rejected."""
    rej = rejects.groupBy("clinic_id", "source_table").agg(F.count(F.lit(1)).alias("rows_rejected"))
    parts = []
    for entity, source in ENTITY_SOURCES:
        r = read[entity].groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rows_read"))
        w = written[entity].groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rows_written"))
        x = rej.where(F.col("source_table") == source).drop("source_table")
        parts.append(r.join(w, "clinic_id", "full_outer").join(x, "clinic_id", "left").select(
            "clinic_id", F.lit(entity).alias("entity"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_written", "rows_rejected")]))
    return reduce(lambda a, b: a.unionByName(b), parts)
