"""Purchase-order intake: ordered header/line feed to orders, matched lines and receipts.

Each header owns the lines after it in feed order. Ownership is a running
count of headers per clinic; to keep a large clinic from landing in one task,
the feed is cut into record-number ranges, each range counts its headers
locally, and a prefix sum over the (small) per-range totals gives every range
its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_date, blank_to_null, not_blank
from ..functions.lookups import CONVERSION_UNITS, unit_name

# Width of the record-number ranges that count headers independently.
RANGE_WIDTH = 1 << 12

ITEM_TYPE = "array<struct<item_code:string,quantity:decimal(18,6),cost:decimal(18,6)>>"


def assign_headers(feed: DataFrame, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Adds ``t`` (normalized record type) and ``header_seq`` (running header count) to every feed row with a record number."""
    f = feed.where("record_num is not null").withColumn("t", F.lower(F.trim("record_type"))).withColumn(
        "item_key", F.coalesce("item_code", F.lit(""))).withColumn(
        "bucket", F.floor(F.col("record_num") / F.lit(range_width)))
    order = ["record_num", F.col("t").asc_nulls_first(), "item_key", "id"]
    local = Window.partitionBy("clinic_id", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    is_header = (F.col("t") == "header").cast("int")
    f = f.withColumn("local_seq", F.sum(is_header).over(local))
    totals = f.groupBy("clinic_id", "bucket").agg(F.sum(is_header).alias("n"))
    prefix = Window.partitionBy("clinic_id").orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("n").over(prefix), F.lit(0))).select(
        F.col("clinic_id").alias("o_clinic"), F.col("bucket").alias("o_bucket"), "offset")
    f = f.join(offsets, (F.col("clinic_id") == F.col("o_clinic")) & F.col("bucket").eqNullSafe(F.col("o_bucket")),
               "left").drop("o_clinic", "o_bucket")
    return f.withColumn("header_seq", (F.col("offset") + F.col("local_seq")).cast("bigint")).where(
        F.col("header_seq") > 0)


def po_orders(feed: DataFrame, start, end):
    """Returns ``(headers, lines)`` for headers dated in ``[start, end)``; lines carry their position."""
    f = assign_headers(feed)
    heads = f.where(F.col("t") == "header").withColumn("order_date", F.try_to_date("order_date", "yyyy-MM-dd")) \
        .where((F.col("order_date") >= as_date(start)) & (F.col("order_date") < as_date(end)))
    heads = heads.select(
        "clinic_id", "header_seq",
        F.coalesce(blank_to_null("po_number"), F.col("record_num").cast("string")).alias("order_id"),
        "order_date", blank_to_null("vendor_code").alias("vendor"),
    )
    w = Window.partitionBy("clinic_id", "header_seq").orderBy(
        F.col("record_num").asc_nulls_first(), "item_key", "id")
    lines = f.where(F.col("t") == "line_item").join(heads.select("clinic_id", "header_seq", "order_date"),
                                                    ["clinic_id", "header_seq"], "left_semi")
    lines = lines.withColumn("line_num", F.row_number().over(w).cast("int"))
    return heads, lines


def po_headers(heads: DataFrame, lines: DataFrame) -> DataFrame:
    per = lines.groupBy("clinic_id", "header_seq").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.round(F.sum(F.coalesce("cost", F.lit(0))), 2).cast("decimal(18,2)").alias("total_cost"),
        F.array_sort(F.collect_list(F.struct("line_num", "item_code", "quantity", "cost"))).alias("_items"),
    )
    j = heads.join(per, ["clinic_id", "header_seq"], "left")
    items = F.coalesce(
        F.transform("_items", lambda s: F.struct(s["item_code"].alias("item_code"), s["quantity"].alias("quantity"),
                                                 s["cost"].alias("cost"))),
        F.array().cast(ITEM_TYPE),
    )
    return j.select(
        "clinic_id", "header_seq", "order_id", "order_date", "vendor",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "total_cost",
        items.cast(ITEM_TYPE).alias("items"),
    )


def best_catalog_match(items: DataFrame) -> DataFrame:
    """Best catalog row per lookup key: a ``code`` match beats a ``service_code`` match, then newest.

    Both keys are unpivoted into one lookup column so the line join is one equi-join.
    """
    keyed = items.select("*", F.lit(0).alias("kind"), F.col("code").alias("key")).unionByName(
        items.select("*", F.lit(1).alias("kind"), F.col("service_code").alias("key"))).where(F.col("key").isNotNull())
    w = Window.partitionBy("clinic_id", "key").orderBy("kind", F.col("created_at").desc(), F.col("id").desc())
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _guess_unit(form, name):
    f, n = F.lower(form), F.lower(name)
    f = F.coalesce(f, F.lit(""))
    n = F.coalesce(n, F.lit(""))
    return (
        F.when(f.contains("tablet") | n.rlike(r"\b(tab|tabs|tablet|tablets)\b"), "tab")
        .when(f.contains("capsule") | n.rlike(r"\b(cap|caps|capsule|capsules)\b"), "cap")
        .when(f.contains("inject") | n.contains("vial"), "vial")
        .when(f.contains("liquid") | n.contains("ml"), "ml")
        .when(n.contains("kg"), "kg")
        .when(n.contains("gram") | n.contains(" g "), "g")
    )


def po_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    m = best_catalog_match(items).select(
        "clinic_id", F.col("key").alias("item_code"), F.col("code").alias("matched_code"), F.col("uom").alias("m_uom"),
        F.col("dosage_form").alias("m_form"), F.col("name").alias("m_name"), F.col("pack_size").alias("m_pack"),
        F.lit(True).alias("matched"))
    j = lines.join(m, ["clinic_id", "item_code"], "left")
    unit = F.when(not_blank("m_uom"), unit_name("m_uom")).otherwise(_guess_unit(F.col("m_form"), F.col("m_name")))
    j = j.withColumn("normalized_uom", unit)
    status = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0) | F.col("cost").isNull(), "excluded")
        .when(F.col("matched").isNull(), "legacy_unmatched")
        .when(F.col("normalized_uom").isin(*CONVERSION_UNITS), "conversion_needed")
        .when(F.col("normalized_uom").isNull(), "legacy_unmatched")
        .otherwise("clean")
    )
    pack = F.regexp_replace("m_pack", "[^0-9.]", "").try_cast("decimal(18,6)")
    return j.select(
        "clinic_id", "header_seq", "line_num", "item_code", "matched_code", "normalized_uom",
        pack.alias("pack_size"), "quantity",
        F.when(F.col("quantity") > 0, F.round(F.col("cost") / F.col("quantity"), 4)).cast("decimal(18,4)")
        .alias("unit_cost"),
        status.alias("status"),
    )


def inventory_receipts(lines: DataFrame, heads: DataFrame) -> DataFrame:
    ok = lines.where(F.col("status") != "excluded").join(
        heads.select("clinic_id", "header_seq", "order_date"), ["clinic_id", "header_seq"])
    return ok.select(
        "clinic_id", "header_seq", "line_num",
        F.coalesce("matched_code", "item_code").alias("product_code"),
        F.col("order_date").alias("movement_date"), F.lit("receipt").alias("movement_type"),
        "quantity", "unit_cost",
        F.when(F.col("status") == "clean", "normalized").when(F.col("status") == "conversion_needed", "raw")
        .otherwise("estimated").alias("confidence"),
    )


def purchase_order_intake(feed: DataFrame, heads: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    clinics = feed.select("clinic_id").distinct()
    h = heads.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("headers"))
    statuses = ("clean", "conversion_needed", "legacy_unmatched", "excluded")
    ln = lines.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("lines"),
                                        *[F.count_if(F.col("status") == s).alias(s) for s in statuses])
    rc = receipts.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("receipts"))
    j = clinics.join(h, "clinic_id", "left").join(ln, "clinic_id", "left").join(rc, "clinic_id", "left")
    return j.select("clinic_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("headers", "lines", "receipts", *statuses)])


def billed_service(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts of known products with the service that each is billed as: the one in the newest catalog row of its code."""
    newest = items.where("code is not null").groupBy("clinic_id", F.col("code").alias("product_code")).agg(
        F.max_by(F.struct("service_code"), F.struct("created_at", "id")).alias("item"))
    return receipts.where("product_code is not null").join(newest, ["clinic_id", "product_code"], "left").withColumn(
        "service_code", F.coalesce(blank_to_null("item.service_code"), "product_code")).drop("item")


def _billed(ledger: DataFrame) -> DataFrame:
    return ledger.where("amount > 0 and quantity > 0")


def inventory_usage(receipts: DataFrame, items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units and cost bought for each service beside the units and revenue billed; units are not converted."""
    service = ["clinic_id", "service_code"]
    money = lambda c: F.round(F.coalesce(c, F.lit(0)), 2).cast("decimal(18,2)")
    bought = billed_service(receipts, items).groupBy(*service).agg(
        money(F.sum("quantity")).alias("units_bought"), money(F.sum(F.col("quantity") * F.col("unit_cost"))).alias("cost"),
        F.max("movement_date").alias("last_bought"))
    billed = _billed(ledger).groupBy(*service).agg(F.sum("quantity").alias("units_billed"), F.sum("amount").alias("revenue"))
    out = bought.join(billed, service, "left").withColumns({c: money(F.col(c)) for c in ("units_billed", "revenue")})
    return out.withColumn("units_left", (F.col("units_bought") - F.col("units_billed")).cast("decimal(18,2)"))


def invoice_dispenses(receipts: DataFrame, items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outgoing movements: the units billed each day of services that were bought."""
    bought = billed_service(receipts, items).select("clinic_id", "service_code").distinct()
    return _billed(ledger).join(bought, ["clinic_id", "service_code"], "left_semi").groupBy(
        "clinic_id", F.col("service_code").alias("product_code"), F.col("txn_date").alias("movement_date")).agg(
        F.sum("quantity").alias("quantity")).withColumn("movement_type", F.lit("invoice_dispense"))
