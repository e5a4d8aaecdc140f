"""Small standardized ledgers for worked cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("clinic_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("line_num", T.IntegerType()),
    T.StructField("service_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DecimalType(10, 2)),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("service_type", T.StringType()),
])


def ledger_rows(spark, rows, clinics=("c1", "c2")):
    """Ledger lines from (day, txn_id, code, amount, quantity[, description]) tuples, repeated per clinic.

    The second clinic reuses the same codes, so a job that forgets to group by
    clinic mixes the two and fails the expected counts.
    """
    out = []
    next_id = 1
    for c in clinics:
        for r in rows:
            day, txn, code, amount, qty = r[:5]
            desc = r[5] if len(r) > 5 else "Service " + code
            out.append((c, next_id, dt.date.fromisoformat(day), txn, 1, code, desc, Decimal(str(qty)),
                        Decimal(str(amount)), "other"))
            next_id += 1
    return spark.createDataFrame(out, LEDGER_SCHEMA)
